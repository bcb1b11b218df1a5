"""DataFrame-to-DataFrame operators over parsed logs and text lines."""
