"""The command line lists every job and rejects unknown ones."""

from __future__ import annotations

import pytest

from spokes.__main__ import _job_names, main


def test_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    out = capsys.readouterr().out
    for name in ("fct_trips", "report_station_demand", "stream_trip_fact", "segment_classifier"):
        assert name in out
    assert len(_job_names()) == len(out.strip().splitlines())


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["job", "no_such_job", "--landed", "/nowhere"])
