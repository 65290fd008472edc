"""Running a piece of a test in a Python process of its own."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

_SESSION = """
from tidemark.session import build_session
spark = build_session("later-job", master="local[4]", shuffle_partitions=8,
                      **{"spark.checkpoint.dir": SHARED})
spark.sparkContext.setLogLevel("ERROR")
"""


def run_later(shared: str, code: str) -> str:
    """Run ``code`` with a new session on the shared folder; what it printed."""
    done = subprocess.run(
        [sys.executable, "-c", f"SHARED = {shared!r}\n{_SESSION}\n{code}"], timeout=600, text=True,
        capture_output=True, env=os.environ | {
            "PYTHONPATH": str(Path(__file__).resolve().parent.parent)})
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout
