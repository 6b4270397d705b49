"""Test that task closures can be unpickled on workers without the package installed."""

import subprocess
import sys

from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

from martwright.llm import queries

UNPICKLE_SCRIPT = """
import pathlib, pickle
for path in pathlib.Path().glob("*.pickle"):
    pickle.loads(path.read_bytes())
"""


def test_task_closures_unpickle_without_package_installed(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_dumps = CloudPickleSerializer.dumps
    payloads = []

    def recording_dumps(serializer, command):
        pickled = original_dumps(serializer, command)
        # Spark broadcasts a large command and then pickles the handle, which only a worker can load.
        if not isinstance(command, Broadcast):
            payloads.append(pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
    for job in (queries.quality_scores, queries.repeated_bytes_report):
        job(spark, sample_dir)
    for i, payload in enumerate(payloads):
        (tmp_path / f"{i}.pickle").write_bytes(payload)
    assert payloads
    subprocess.run(
        [sys.executable, "-E", "-c", UNPICKLE_SCRIPT], cwd=tmp_path, check=True
    )
