"""Command line: run a job over a folder of tables and write its result.

    python -m quarry list
    python -m quarry run word_stats_report --data /warehouse/tables --out /warehouse/out/words --format parquet
    python -m quarry word-report --input "/data/books/*.txt" --out /warehouse/out/book_report
    python -m quarry crack --input "/data/intercepts/*.txt" --dictionary /data/words.txt --out /warehouse/out/crack
    python -m quarry pagerank --input /data/links.txt --out /warehouse/out/ranks
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import functions as F

from quarry.plans import cipher_jobs, graph_jobs, ml_jobs, stream_jobs, table_jobs, text_jobs
from quarry.session import build_session
from quarry.sources import files

MODULES = [text_jobs, cipher_jobs, graph_jobs, table_jobs, ml_jobs, stream_jobs]


def jobs() -> dict:
    """Every public job ``(spark, data_dir) -> DataFrame`` of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs over named tables")
    run = sub.add_parser("run", help="run one job over a folder of <table>.parquet files")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--mode", default="error")
    words = sub.add_parser("word-report", help="word and character reports for text files")
    words.add_argument("--input", required=True)
    words.add_argument("--out", required=True)
    crack = sub.add_parser("crack", help="recover the shift key of every text file and decode it")
    crack.add_argument("--input", required=True)
    crack.add_argument("--dictionary", required=True, help="text file with one word per line")
    crack.add_argument("--out", required=True)
    rank = sub.add_parser("pagerank", help="damped rank history of an adjacency-list text file")
    rank.add_argument("--input", required=True)
    rank.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session("quarry")
    if args.command == "run":
        result = jobs()[args.job](spark, args.data)
        result.write.mode(args.mode).format(args.format).option("header", True).save(args.out)
    elif args.command == "word-report":
        totals = text_jobs.write_word_reports(spark, files.read_lines(spark, args.input), args.out)
        print(totals.first().asDict())
    elif args.command == "crack":
        lines = files.read_lines(spark, args.input).select(
            F.input_file_name().alias("doc_name"),
            F.monotonically_increasing_id().alias("line_no"),
            "value",
        )
        dictionary = files.read_lines(spark, args.dictionary).select(F.trim("value").alias("word"))
        keys = cipher_jobs.run_crack_job(spark, lines, dictionary, args.out)
        failed = keys.where("key < 0")
        failed.write.mode("error").option("header", True).csv(f"{args.out}/failed_files")
        print(f"files without a key: {failed.count()} (listed in {args.out}/failed_files)")
    elif args.command == "pagerank":
        graph_jobs.run_pagerank_job(spark, files.read_lines(spark, args.input), args.out)


if __name__ == "__main__":
    main()
