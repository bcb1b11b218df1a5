"""Path-to-path jobs and table maintenance built from the operators."""
