"""The session every job expects: UTC, AQE with skew handling, no UI, checkpoints cleaned by Spark.
Built in a separate process, since the test process already holds a session."""

import json
import os
import subprocess
import sys

SCRIPT = """
import json
from callpulse.session import build_session
spark = build_session(master="local[1]")
keys = ["spark.sql.session.timeZone", "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
        "spark.ui.enabled", "spark.cleaner.referenceTracking.cleanCheckpoints",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
print(json.dumps({k: spark.conf.get(k) for k in keys}))
spark.stop()
"""


def test_build_session_settings():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=root, capture_output=True, text=True, timeout=300,
                         env={**os.environ, "PYTHONPATH": root})
    conf = json.loads(out.stdout.strip().splitlines()[-1])
    assert conf == {"spark.sql.session.timeZone": "UTC", "spark.sql.adaptive.enabled": "true",
                    "spark.sql.adaptive.skewJoin.enabled": "true", "spark.ui.enabled": "false",
                    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m"}
