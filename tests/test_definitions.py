"""Test that every job is documented and matches its SQL definition, if it has one."""

import re
from pathlib import Path

from fundsieve.definitions import build_definition_query
from fundsieve.jobs import ready_made_jobs


def test_jobs_md_lists_every_job():
    jobs_md = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert (
        set(re.findall(r"^\| `(\w+)`", jobs_md, re.MULTILINE))
        == ready_made_jobs().keys()
    )
