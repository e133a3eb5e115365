"""Command line: run one job over a folder of input tables.

    python -m hrlake build-warehouse --data-dir /data/hr --target /lake/warehouse
    python -m hrlake build-marts --data-dir /data/hr --target /lake/marts --run-date 2024-10-14
    python -m hrlake query employees_by_age_band --data-dir /data/hr --out /lake/reports/age_band

Inputs are ``<data-dir>/<table>.parquet``. Jobs print their small report (one row per
table or mart); ``query`` writes a query's result as Parquet.
"""

from __future__ import annotations

import argparse

from hrlake.operators import ml
from hrlake.operators.fact import HrFact
from hrlake.plans import cleaning, documents, jobs, marts, reports, warehouse
from hrlake.session import build_session
from hrlake.sources.tables import HR_SOURCES, read_table

QUERY_MODULES = (warehouse, marts, reports, cleaning, documents)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hrlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["ingest-staging", "build-warehouse", "build-marts", "bi-export",
                                        "ingest-candidates", "documents-to-staging", "train-model",
                                        "score-candidates", "query"])
    parser.add_argument("name", nargs="?", help="query name for the 'query' job")
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--target", help="output folder of a job")
    parser.add_argument("--out", help="output folder of a query")
    parser.add_argument("--run-date", help="run date of build-marts (default: today)")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"],
                        help="format of the HR exports read by ingest-staging")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    def table(name: str):
        return read_table(spark, args.data_dir, name)
    if args.job == "ingest-staging":
        report = jobs.ingest_staging(spark, jobs.read_exports(spark, args.data_dir, args.format, HR_SOURCES),
                                     args.target)
    elif args.job == "build-warehouse":
        report = jobs.build_warehouse(spark, table("payroll"), table("training"), table("performance"), args.target)
    elif args.job == "build-marts":
        fact = HrFact(table("payroll"), table("training"), table("performance"))
        report = jobs.build_marts(spark, fact, table("candidates"), args.target, args.run_date)
    elif args.job == "bi-export":
        from hrlake.operators.warehouse import fact_hr
        report = jobs.bi_export(spark, fact_hr(table("payroll"), table("training"), table("performance")),
                                table("candidates"), args.target)
    elif args.job == "ingest-candidates":
        report = jobs.ingest_candidates(spark, table("candidates"), f"{args.target}/topic", args.target)
    elif args.job == "documents-to-staging":
        report = jobs.documents_to_staging(spark, table("candidate_documents"), args.target)
    elif args.job == "train-model":
        model = ml.fit_hire_model(table("candidates"))
        ml.save_model(model, f"{args.target}/model")
        report = ml.coefficients(spark, model)
    elif args.job == "score-candidates":
        model = ml.load_model(f"{args.target}/model")
        ml.score(model, table("candidates")).write.mode("overwrite").parquet(f"{args.target}/scores")
        report = spark.read.parquet(f"{args.target}/scores").groupBy("predicted_hire").count()
    else:
        fn = next((getattr(m, args.name) for m in QUERY_MODULES if hasattr(m, args.name)), None)
        if fn is None:
            parser.error(f"unknown query {args.name}")
        fn(spark, args.data_dir).write.mode("overwrite").parquet(args.out)
        report = spark.read.parquet(args.out).groupBy().count()
    report.show(truncate=False)


if __name__ == "__main__":
    main()
