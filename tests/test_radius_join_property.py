"""The grid radius join returns exactly the brute-force pairs, anywhere on Earth."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sitelens.operators import market

R = 6371.0


def brute(centres, businesses):
    out = {}
    for sid, lat1, lon1, r in centres:
        if r < 0:
            continue
        for bid, lat2, lon2 in businesses:
            if lat2 is None:
                continue
            p1, p2 = math.radians(lat1), math.radians(lat2)
            dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
            a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
            a = min(max(a, 0.0), 1.0)
            d = 2 * R * math.atan2(math.sqrt(a), math.sqrt(1 - a))
            out[(sid, bid)] = (d, r)
    return out


lat = st.one_of(st.floats(-90, 90), st.sampled_from([90.0, -90.0, 89.99, -89.99, 0.0]))
lon = st.one_of(st.floats(-180, 180), st.sampled_from([180.0, -180.0, 179.99, -179.99]))
radius = st.one_of(st.sampled_from([0.0, 1.0, 5.0, 50.0, 500.0, 5000.0, 20100.0, 1e9, -3.0]),
                   st.floats(0, 3000))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(centres=st.lists(st.tuples(lat, lon, radius), min_size=1, max_size=4),
       points=st.lists(st.tuples(lat, lon), min_size=1, max_size=25))
def test_grid_join_equals_brute_force(spark, centres, points):
    c_rows = [(i, a, b, r) for i, (a, b, r) in enumerate(centres)]
    # Points near each centre make small radii meaningful.
    b_rows = [(f"b{i}", a, b) for i, (a, b) in enumerate(points)]
    for i, (a, b, _) in enumerate(centres):
        b_rows.append((f"n{i}", max(-90.0, min(90.0, a + 0.01)), b))
    b_rows.append(("missing", None, None))
    c_df = spark.createDataFrame(c_rows, "search_id long, lat double, lon double, radius_km double")
    b_df = spark.createDataFrame(b_rows, "business_id string, latitude double, longitude double")
    got = {(r.search_id, r.business_id) for r in market.radius_join(c_df, b_df).collect()}
    expected = brute(c_rows, b_rows)
    for key, (d, r) in expected.items():
        rounded = round(d, 2)
        near_boundary = abs(d * 100 - round(d * 100) - 0.5) < 1e-4 or abs(rounded - r) < 1e-6
        if near_boundary:
            continue
        assert (key in got) == (rounded <= r), (key, d, r)
    assert got <= set(expected)
