import ipaddress
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from accesslens import catalog
from accesslens.operators.addresses import address_digits, heavy_address_ranges

SPELLINGS = [
    "192.0.2.1", "0.0.0.0", "255.255.255.255", "01.2.3.4", "256.1.1.1", "1.2.3", "1.2.3.4.5", " 1.2.3.4", "1.2.3.4\n", "", "host", "1..2.3",
    "::", "::1", "1::", "2001:DB8::A", "2001:0db8:0:0:0:0:0:000a", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4::5:6:7:8",
    "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "1::2::3", ":::", "1:::2", ":1", "1:", ":1::2", "1::2:", "12345::", "g::1", "fe80::1%eth0", "::1\n",
    "::ffff:192.0.2.1", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "::ffff:192.0.2.01", "::1.2.3", "1.2.3.4::", "1.2.3.4:1::", "::1.2.3.4:5", "1:2:3:4:5:1.2.3.4",
]


def _address(text: str | None):
    try:
        found = ipaddress.ip_address(text)
    except ValueError:
        return None
    return None if getattr(found, "scope_id", None) else found


def test_spellings_are_read_like_the_address_library_does(spark):
    rows = spark.createDataFrame([(s,) for s in SPELLINGS + [None]], "s string").select("s", address_digits(F.col("s")).alias("d")).collect()
    assert {r.s: r.d for r in rows} == {s: (a := _address(s)) and a.packed.hex() for s in SPELLINGS + [None]}


def _ranges(records, share=0.01):
    """Every range in turn, each without the addresses of heavy ranges found before it."""
    usable = [(a, n) for text, n in records if (a := _address(text))]
    whole, heavy = sum(n for _, n in usable), {}
    if whole <= 0:
        return heavy
    left = Counter()
    for a, n in usable:
        left[a] += n
    for lengths in zip((32, 24, 16, 8), (128, 64, 48, 32)):
        total, net = Counter(), Counter()
        around = lambda a: ipaddress.ip_network((a, lengths[a.version == 6]), strict=False)
        for a, n in usable:
            total[around(a)] += n
        for a, n in left.items():
            net[around(a)] += n
        new = {r for r, n in net.items() if n >= share * whole}
        heavy |= {f"{r.network_address.exploded}/{r.prefixlen}": (total[r], net[r]) for r in new}
        left = Counter({a: n for a, n in left.items() if around(a) not in new})
    return heavy


def _found(log, share=0.01):
    return {r.address_range: (r.total, r.net_total) for r in heavy_address_ranges(log, share).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ranges_equal_a_plain_count(spark, data_root, scale):
    log = catalog.tab_log(spark, os.path.join(data_root, scale))
    records = [(r.server_ip, r.upload + r.download) for r in log.select("server_ip", "upload", "download").collect()]
    expected = _ranges(records)
    assert len({r.rpartition("/")[2] for r in expected}) > 2 and _found(log) == expected


def test_nested_ranges_spellings_and_no_traffic(spark):
    log = lambda rows: spark.createDataFrame(rows, "server_ip string, upload long, download long")
    rows = [("10.0.0.1", 40, 10), ("10.0.0.2", 5, 0), ("10.0.0.3", 5, 0), ("10.0.1.1", 5, 0), ("10.9.0.1", 5, 0)]
    rows += [("2001:db8::1", 10, 0), ("2001:DB8:0::0001", 10, 0), ("nowhere", 1000, 0), (None, 1000, 0), ("2001:db8:1::", 10, 0)]
    assert _found(log(rows), 0.1) == {
        "10.0.0.1/32": (50, 50), "10.0.0.0/24": (60, 10), "10.0.0.0/8": (70, 10),
        "2001:0db8:0000:0000:0000:0000:0000:0001/128": (20, 20), "2001:0db8:0001:0000:0000:0000:0000:0000/128": (10, 10),
    }
    assert _found(log([("10.0.0.1", 0, 0)])) == _found(log([("10.0.0.1", 5, -9)])) == _found(log([])) == {}
