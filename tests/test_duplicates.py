"""Duplicate listings against a comparison of all pairs, on invented businesses."""

from __future__ import annotations

import math
import random

from sitelens.operators.duplicates import duplicate_listings


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(12742 * math.asin(min(1.0, math.sqrt(h))), 2)


def groups_of(rows, radius):
    good = [(i, n.strip().lower(), (la, lo)) for i, n, la, lo in rows
            if n and n.strip() and None not in (la, lo) and math.isfinite(la) and math.isfinite(lo)]
    group = {i: i for i, *_ in good}
    changed = True
    while changed:
        changed = False
        for i, n, p in good:
            for j, m, q in good:
                low = min(group[i], group[j])
                if n == m and km(p, q) <= radius and max(group[i], group[j]) != low:
                    group[i] = group[j] = low
                    changed = True
    sizes = {g: sum(x == g for x in group.values()) for g in group.values()}
    return {(i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1}


def test_groups_follow_chains_of_any_length(spark):
    r = random.Random(6)
    places = [(48.2, 16.3), (0.0, 0.0), (-33.9, 179.9999), (-33.9, -179.9999), (89.9995, 10.0), (-90.0, 0.0)]
    rows = []
    for k in range(240):
        lat, lon = r.choice(places)
        rows.append((f"b{k:03}", r.choice(["Café ÉTÉ", " café été\t", "Pizza", "pizza  bar", "Pizza Bar"]),
                     max(-90.0, min(90.0, lat + r.uniform(-0.004, 0.004))), lon + r.uniform(-0.004, 0.004)))
    rows += [(f"c{k:02}", "Chain", 10.0 + 0.0008 * k, 20.0) for k in range(40)]
    rows += [(f"d{k:02}", "Tower", 50.0, 8.0) for k in range(30)]
    rows += [("x1", None, 50.0, 8.0), ("x2", "  ", 50.0, 8.0), ("x3", "Tower", None, 8.0), ("x4", "Tower", math.nan, 8.0),
             ("x5", "Tower", 50.0, math.inf), rows[0], rows[0]]
    df = spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double")
    for radius in (0.1, 2.0):
        got = {tuple(x) for x in duplicate_listings(df, radius).collect()}
        assert got == groups_of(rows, radius)
    assert ("c39", "c00", 40) in got
    assert duplicate_listings(df.limit(0)).count() == 0
