"""The command line runs a whole night and shows a published table."""

import os
import subprocess
import sys

from tests.conftest import data_root


def _run(*args):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "hourvault", *args, "--master", "local[2]"],
                         cwd=repo, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    return out.stdout


def test_nightly_then_view(scratch):
    wh = os.path.join(scratch, "wh")
    report = _run("nightly", "--root", data_root("sf0.001"), "--warehouse", wh,
                  "--run-time", "2025-02-17 07:00:00")
    for table in ["weekly_active_repos", "pr_merge_latency", "top_event_types", "stars_per_day"]:
        assert table in report
    view = _run("view", "--warehouse", wh, "--table", "stars_per_day")
    assert "2025-02-10" in view and "star_count" in view
