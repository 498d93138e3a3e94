import numpy as np

from tremor.jobs import log_analytics as la
from tremor.operators import events as ev


def _cost(a, g):
    return float((a[:, 2] * np.hypot(a[:, 0] - g[0], a[:, 1] - g[1])).sum())


def _best_known(a, iters=20_000):
    # Brute force: plain Weiszfeld for many steps, and every data point as a candidate.
    x, y, w = a[:, 0], a[:, 1], a[:, 2]
    gx, gy = (w * x).sum() / w.sum(), (w * y).sum() / w.sum()
    for _ in range(iters):
        d = np.hypot(x - gx, y - gy)
        if (d < 1e-12).any():
            break
        q = w / d
        gx, gy = (q * x).sum() / q.sum(), (q * y).sum() / q.sum()
    return min([_cost(a, (gx, gy))] + [_cost(a, (p[0], p[1])) for p in a])


def test_windows_within_tolerance(spark, odd_dir):
    out = la.window_geometric_median(spark, odd_dir).collect()
    pts = ev.points(ev.type_events(spark.read.parquet(f"{odd_dir}/event_log.parquet")))
    from tremor.operators.aggregates import with_tumbling_window
    grouped = {}
    for r in with_tumbling_window(pts, "record_ts", "30 minutes").select("window_start", "x", "y").collect():
        grouped.setdefault(r[0], []).append((r[1], r[2], 1.0))
    assert len(out) == len(grouped)
    for r in out:
        a = np.array(grouped[r["window_start"]])
        assert r["n"] == len(a)
        assert _cost(a, (r["gm_x"], r["gm_y"])) <= (1 + 1e-6) * _best_known(a, 2_000) + 1e-9
