"""Test that the corpus operators README stays in sync with the code."""

import re
from pathlib import Path

from martwright import llm
from martwright.llm.__main__ import JOBS

README_TEXT = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")


def test_readme_lists_every_job():
    assert re.findall(r"\| `(\w+)` \|$", README_TEXT, re.MULTILINE) == [
        job.__name__ for job in JOBS
    ]


def test_readme_example_runs(spark, sample_dir):
    namespace = {"spark": spark, "data_dir": sample_dir}
    exec(re.search(r"```python\n(.*?)```", README_TEXT, re.DOTALL)[1], namespace)
    assert not namespace["sequences"].isEmpty()
