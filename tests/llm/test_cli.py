"""Test that the CLI writes job output and rejects unsafe runs before starting the job."""

import pyarrow.parquet as pq
import pytest

from pricewright.llm import queries
from pricewright.llm.cli import JOBS, main, run_job_cli


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--source" in capsys.readouterr().out


def test_job_reads_extra_table_and_writes_all_rows(spark, sample_folder, tmp_path):
    pages_path = f"{sample_folder}/pages.parquet"
    output_path = f"{tmp_path}/verdicts"
    main(
        [
            "url-verdicts",
            "--source",
            sample_folder,
            "--listed",
            pages_path,
            "--output",
            output_path,
        ]
    )
    assert (
        pq.read_table(output_path)["listed"].to_pylist()
        == [True] * pq.read_table(pages_path).num_rows
    )


def test_rejects_existing_output_path(spark, sample_folder, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run_job_cli(
            queries.simhash_groups,
            ["--source", sample_folder, "--output", str(tmp_path)],
        )
    assert "exists already" in capsys.readouterr().err


def test_rejects_writing_pseudonyms_with_demo_key(
    spark, sample_folder, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(
            [
                "pseudonymized-documents",
                "--source",
                sample_folder,
                "--output",
                f"{tmp_path}/texts",
            ]
        )
    assert (
        queries.SECRET_CONFIG_KEY in capsys.readouterr().err
        and not (tmp_path / "texts").exists()
    )
