"""Command line: run one job from an input path to a new output folder.

    python -m recordframe average census/records out/means
    python -m recordframe projection census/text out/projection --attributes age,relationship,native_country
    spark-submit --py-files recordframe.zip recordframe/__main__.py selection hdfs:///in hdfs:///out

Line jobs read text files (lines keyed by byte offset; the text mean, which
needs no offsets, reads lines with Spark's own text source) and record jobs
read sequence files of (Text, Text), as the original jobs did; ``--input-format
parquet`` reads a table with the same columns instead (``byte_offset, line``
or ``key, value``). Results are written as sorted ``key<TAB>value`` text,
except ``lines-to-records`` (sequence files) and ``records-to-table``
(Parquet). ``update-average`` adds the text files that are new since its last run to the
means stored in the output folder, which may exist. The exit status is 0 on success and 1 on failure.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recordframe.functions.fields import CENSUS_LAYOUT
from recordframe.plans import jobs
from recordframe.plans.stored_average import update_stored_average
from recordframe.sources import (
    scan_sequence_file,
    scan_text_lines,
    write_kv_text,
    write_sequence_file,
    write_table,
)

LINE_JOBS = {"projection", "text-selection", "text-average", "lines-to-records"}


def _csv(text: str) -> list[str]:
    return [part for part in text.split(",") if part]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recordframe", description=__doc__.split("\n")[0])
    parser.add_argument(
        "job",
        choices=[
            "projection",
            "record-projection",
            "selection",
            "key-selection",
            "text-selection",
            "average",
            "sum",
            "text-average",
            "private-average",
            "lines-to-records",
            "records-to-table",
            "update-average",
        ],
    )
    parser.add_argument("input", help="file, folder or glob to read")
    parser.add_argument("output", help="folder to create; must not exist, but for update-average")
    parser.add_argument("--input-format", choices=["native", "parquet"], default="native")
    parser.add_argument(
        "--lone-cr", action="store_true", help="end the lines of text input at a CR without LF too"
    )
    parser.add_argument("--layout", type=_csv, default=list(CENSUS_LAYOUT), help="field names, in order")
    parser.add_argument("--attributes", type=_csv, default=list(jobs.PROJECTED))
    parser.add_argument("--header-marker", default=jobs.HEADER_MARKER)
    parser.add_argument("--attribute", default="workclass", help="attribute the selection tests")
    parser.add_argument("--value", default="Private", help="value the selection keeps")
    parser.add_argument("--key", default="0", help="key the key selection keeps")
    parser.add_argument("--by", default="native_country")
    parser.add_argument("--measure", default="capital_gain")
    return parser


def _read(spark: SparkSession, args) -> DataFrame:
    if args.input_format == "parquet":
        return spark.read.parquet(args.input)
    if args.job == "text-average":
        return scan_text_lines(spark, args.input, offsets=False, lone_cr=args.lone_cr)
    if args.job in LINE_JOBS:
        return scan_text_lines(spark, args.input, lone_cr=args.lone_cr)
    return scan_sequence_file(spark, args.input)


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run the job ``argv`` describes; raises on failure."""
    _run_parsed(spark, _parser().parse_args(list(argv)))


def _run_parsed(spark: SparkSession, args: argparse.Namespace) -> None:
    layout = tuple(args.layout)
    grouped = {"by": args.by, "measure": args.measure, "layout": layout}
    if args.job == "update-average":
        update_stored_average(spark, args.input, args.output, header_marker=args.header_marker, **grouped)
        return
    data = _read(spark, args)
    job = args.job
    if job == "lines-to-records":
        write_sequence_file(jobs.lines_to_records(data, args.header_marker), args.output)
        return
    if job == "records-to-table":
        write_table(jobs.records_to_table(data, args.measure, layout), args.output)
        return
    if job == "projection":
        result = jobs.projection_job(data, args.attributes, args.header_marker, layout, ordered=True)
    elif job == "record-projection":
        result = jobs.record_projection_job(data, args.attributes, layout, ordered=True)
    elif job == "selection":
        result = jobs.selection_job(data, args.attribute, args.value, layout, ordered=True)
    elif job == "key-selection":
        result = jobs.key_selection_job(data, args.key)
    elif job == "text-selection":
        result = jobs.text_selection_job(data, args.attribute, args.value, layout, ordered=True)
    else:
        if job == "average":
            result = jobs.average_job(data, **grouped)
        elif job == "sum":
            result = jobs.sum_job(data, **grouped)
        elif job == "text-average":
            result = jobs.text_average_job(data, header_marker=args.header_marker, **grouped)
        else:
            result = jobs.private_average_job(data, args.attribute, args.value, **grouped)
        key, value = result.columns
        write_kv_text(result, args.output, key, value)
        return
    write_kv_text(result, args.output, order=False)


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(list(sys.argv[1:] if argv is None else argv))
    spark = SparkSession.builder.appName("recordframe").getOrCreate()
    try:
        _run_parsed(spark, args)
    except Exception as error:
        print(f"recordframe: {error}", file=sys.stderr)
        return 1
    return 0
