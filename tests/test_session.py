"""Session helpers: state goes under the session's checkpoint folder, one fresh folder per run."""

import os
import subprocess
import sys
import tempfile

from viewtrend.session import checkpoint_root, list_names, touch, work_dir


def test_work_dirs_live_under_the_checkpoint_folder_and_are_fresh(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert root == (configured.rstrip("/") if configured else spark.sparkContext.getCheckpointDir())
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")


def test_markers_are_listed(spark):
    folder = work_dir(spark, "markers")
    assert list_names(spark, folder) == []
    touch(spark, f"{folder}/20220401")
    touch(spark, f"{folder}/20220402")
    touch(spark, f"{folder}/20220401")
    assert sorted(list_names(spark, folder)) == ["20220401", "20220402"]


def test_a_session_on_one_machine_needs_no_setting():
    # A process of its own, which reads no configuration files.
    code = (
        "from viewtrend.session import Scratch, checkpoint_root, get_session\n"
        "spark = get_session(master='local[1]', conf={'spark.ui.enabled': 'false'})\n"
        "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
        "assert checkpoint_root(spark) == checkpoint_root(spark)\n"
        "assert Scratch(spark, 'job').save(spark.range(3), 'rows').count() == 3\n"
    )
    env = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="no-settings-"), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", code], env=env, check=True, timeout=120)
