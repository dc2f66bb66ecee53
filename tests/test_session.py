"""The shared work folder in a session that names none."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
assert spark.conf.get("spark.checkpoint.dir", None) is None
from courierlake.session import ensure_checkpoint_dir, shared_dir
first = shared_dir(spark)
assert shared_dir(spark) == first
ensure_checkpoint_dir(spark)
df = spark.range(10).checkpoint()
assert df.count() == 10
print("OK", first)
"""


def test_local_session_without_a_setting_gets_one_scratch_folder():
    # An empty configuration folder: no defaults file names a checkpoint folder.
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="run-"))
    env["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))), env.get("PYTHONPATH", "")])
    out = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "OK" in out.stdout
