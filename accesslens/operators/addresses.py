"""Traffic by address range, at the prefix lengths in which addresses are handed out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.session import work_dir

#: Prefix lengths in bits, longest first.
IPV4_PREFIXES = (32, 24, 16, 8)
IPV6_PREFIXES = (128, 64, 48, 32)

_BYTE = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
DOTTED = rf"\A{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}\z"


def _dotted_digits(text: Column) -> Column:
    """The eight hex digits of four dotted numbers, or null."""
    number = lambda part: F.lpad(F.hex(part.try_cast("int")), 2, "0")
    return F.when(text.rlike(DOTTED), F.lower(F.concat_ws("", F.transform(F.split(text, r"\."), number))))


def address_digits(address: Column) -> Column:
    """An address as lower-case hex digits, the same for all of its spellings.

    IPv4 has 8 digits and IPv6 has 32. An IPv6 address may leave out zero
    groups (``::``) and leading zeros, and may end in a dotted IPv4 address.
    Anything else is null, such as IPv4 numbers with leading zeros or an
    address with a zone.
    """
    tail = _dotted_digits(F.regexp_extract(address, r"\A[^.]*:([0-9.]+)\z", 1))
    spelled = F.concat(F.regexp_extract(address, r"\A([^.]*:)", 1), F.substring(tail, 1, 4), F.lit(":"), F.substring(tail, 5, 4))
    plain = F.when(address.contains("."), spelled).otherwise(address)
    nothing = F.array().cast("array<string>")
    groups = lambda half: F.when(F.coalesce(half, F.lit("")) == "", nothing).otherwise(F.split(half, ":"))
    halves = F.split(plain, "::")
    left, right = groups(F.get(halves, 0)), groups(F.get(halves, 1))
    missing = 8 - F.size(left) - F.size(right)
    complete = ((F.size(halves) == 1) & (missing == 0)) | ((F.size(halves) == 2) & (missing > 0))
    valid = complete & F.forall(F.concat(left, right), lambda g: g.rlike(r"\A[0-9a-fA-F]{1,4}\z"))
    full = F.concat(left, F.array_repeat(F.lit("0"), missing), right)
    ipv6 = F.when(valid, F.lower(F.concat_ws("", F.transform(full, lambda g: F.lpad(g, 4, "0")))))
    return F.when(address.contains(":"), ipv6).otherwise(_dotted_digits(address))


def _range_name(digits: Column, ipv6: Column, bits: Column) -> Column:
    """'192.0.2.0/24', or eight groups of hex digits before the '/'."""
    full = F.rpad(digits, 32, "0")
    parts = lambda n, size, form: F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: form(F.substring(full, i * size + 1, F.lit(size))))
    dotted = F.concat_ws(".", parts(4, 2, lambda p: F.conv(p, 16, 10)))
    return F.concat(F.when(ipv6, F.concat_ws(":", parts(8, 4, lambda p: p))).otherwise(dotted), F.lit("/"), bits.cast("string"))


def heavy_address_ranges(log: DataFrame, share: float = 0.01) -> DataFrame:
    """(address_range, total, net_total): ranges of server addresses that carry ``share`` of all traffic by themselves.

    A range's own traffic is what lies outside the heavy ranges within it, so
    a busy address does not make every range around it heavy. Records whose
    server address is no IP address are left out, of the whole too.

    The log is summed per address once. Each prefix length then sums the
    ranges of the one before, and a heavy range passes on no traffic of its own.
    """
    work_dir(log.sparkSession)
    traffic = log.groupBy("server_ip").agg(F.sum(F.col("upload") + F.col("download")).alias("total"))
    level = (
        traffic.withColumn("digits", address_digits(F.col("server_ip")))
        .filter("digits is not null")
        .select("digits", (F.length("digits") == 32).alias("ipv6"), "total", F.col("total").alias("net_total"))
        .checkpoint()
    )
    whole = level.agg(F.sum("total")).first()[0] or 0
    enough = F.lit(whole).cast("decimal(38,6)") * F.lit(str(share)).cast("decimal(7,6)")
    found = []
    for short, long in zip(IPV4_PREFIXES, IPV6_PREFIXES):
        prefix = F.when(F.col("ipv6"), F.substring("digits", 1, long // 4)).otherwise(F.substring("digits", 1, short // 4))
        sums = level.groupBy("ipv6", prefix.alias("digits")).agg(F.sum("total").alias("total"), F.sum("net_total").alias("net_total"))
        judged = sums.withColumn("heavy", (F.col("net_total") >= enough) & F.lit(whole > 0)).checkpoint()
        bits = F.when(F.col("ipv6"), long).otherwise(short)
        found.append(judged.filter("heavy").select(_range_name(F.col("digits"), F.col("ipv6"), bits).alias("address_range"), "total", "net_total"))
        level = judged.withColumn("net_total", F.when(F.col("heavy"), 0).otherwise(F.col("net_total")))
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
