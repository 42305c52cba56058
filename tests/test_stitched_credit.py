"""Channel credit across a person's browsers agrees with the touches listed one by one."""

import os
from collections import Counter

from waypoint import jobs


def test_summary_counts_the_listed_last_touches(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    summary = jobs.stitched_channel_summary(spark, root).collect()
    listed = Counter((r.source, r.medium) for r in jobs.stitched_last_touch(spark, root).collect())
    assert {(r.source, r.medium): r.last_touch_conversions for r in summary if r.last_touch_conversions} == listed
    for model in ("first_touch", "linear", "position_based"):
        assert abs(sum(r[f"{model}_conversions"] for r in summary) - listed.total()) < 1e-6
