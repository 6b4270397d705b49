"""Test that the documentation stays in sync with the code."""

import re
from pathlib import Path

from martwright.cli import jobs

REPO_ROOT = Path(__file__).parents[1]


def test_every_job_is_documented():
    text = (REPO_ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == set(jobs())


def test_readme_examples_run(spark, sample_dir):
    text = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark, "data_dir": sample_dir}
    for example in re.findall(r"```python\n(.*?)```", text, re.DOTALL):
        exec(example, namespace)
    assert not any(
        namespace[name].isEmpty() for name in ("mart", "per_quarter", "selected")
    )
