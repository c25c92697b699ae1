import re
from pathlib import Path

import pytest

from threadlake.__main__ import discover_jobs, main, parse_options


def test_lists_every_job_with_description(capsys):
    main(["--list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_jobs_md_documents_every_job():
    jobs_markdown = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", jobs_markdown, re.MULTILINE) == list(
        discover_jobs()
    )


def test_casts_options_to_parameter_types():
    options = parse_options(
        discover_jobs()["harvest_feed_answers"], ["output=2023", "gbk=true"]
    )
    assert options == {"output": "2023", "gbk": True}


def test_runs_job_with_options_and_saves_result(spark, awkward_tables, tmp_path):
    main(
        [
            "top_answers_per_question",
            awkward_tables,
            "places=2",
            "--save",
            f"{tmp_path}/top",
        ]
    )
    assert {row.place for row in spark.read.parquet(f"{tmp_path}/top").collect()} == {
        1,
        2,
    }


@pytest.mark.parametrize(
    "arguments", [[], ["nothing", "in"], ["vote_growth", "in", "colour=red"]]
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
