"""The command-line entry runs jobs and queries end to end."""

from __future__ import annotations

import tempfile

from hrlake.__main__ import main


def test_query_and_model_commands(spark, small_dir, capsys):
    out = tempfile.mkdtemp(prefix="cli-")
    main(["query", "employees_by_age_band", "--data-dir", small_dir, "--out", f"{out}/age_band"])
    assert spark.read.parquet(f"{out}/age_band").count() > 0
    main(["train-model", "--data-dir", small_dir, "--target", f"{out}/hiring"])
    main(["score-candidates", "--data-dir", small_dir, "--target", f"{out}/hiring"])
    assert spark.read.parquet(f"{out}/hiring/scores").count() == spark.read.parquet(
        f"{small_dir}/candidates.parquet").count()
    assert "predicted_hire" in capsys.readouterr().out


def test_documents_to_staging_command(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-docs-")
    main(["documents-to-staging", "--data-dir", small_dir, "--target", out])
    assert spark.read.parquet(f"{out}/candidate_documents").count() == spark.read.parquet(
        f"{small_dir}/candidate_documents.parquet").count()
