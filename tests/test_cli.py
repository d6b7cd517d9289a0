"""The command line runs an analysis and writes its result."""

import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

from tests.conftest import DATA_DIR
from trialwise import jobs
from trialwise.__main__ import job_options

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.mark.parametrize("extra", [[], ["--sql"]])
def test_cli_writes_result(scratch, extra):
    out = f"{scratch}/top"
    cmd = [sys.executable, "-m", "trialwise", "top_conditions", f"{DATA_DIR}/sf0.001", "--master", "local",
           "--k", "3", "--output", out, *extra]
    subprocess.run(cmd, cwd=REPO, check=True, capture_output=True, timeout=600)
    table = pq.read_table(out)
    assert table.column_names == ["condition", "n"] and table.num_rows == 3


def test_output_root_reaches_every_job_that_keeps_tables():
    given = {"output_root": "/data/out", "k": None}
    assert job_options(jobs.run_registry_report, given) == {"output_root": "/data/out"}
    assert job_options(jobs.streaming_status_counts, given) == {"out_root": "/data/out"}
    assert job_options(jobs.yearly_update_report, given) == {"tables_root": "/data/out"}
    assert job_options(jobs.current_study_state, given) == {"state_root": "/data/out"}


def test_options_a_job_does_not_take_are_refused():
    with pytest.raises(ValueError, match="study_count takes no --output-root"):
        job_options(jobs.study_count, {"output_root": "/data/out"})
    with pytest.raises(ValueError, match="takes no --k"):
        job_options(jobs.study_count, {"k": 3})
