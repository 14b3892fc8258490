"""Reader for plain CSV logs of any size, validated line by line like service captures.

A log is a single file, or a folder of part files that each have a header and are sorted bytewise
by name. Large files are read in parallel splits, and the lines are numbered afterwards.
"""

import re

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import aliased_columns
from ripplewatch.operators.joins import lookup_join
from ripplewatch.operators.ordering import with_rank
from ripplewatch.session import create_local_dataframe
from ripplewatch.sources.captures import (
    CAPTURE_HEADER,
    parse_capture_samples,
    validate_lines,
    reject_skipped_files,
)
from ripplewatch.sources.storage import (
    FILE_PATH_EXPR,
    Folder,
    materialize,
    read_exactly,
)

# Spark skips a file whose name starts with a dot or an underscore, and fails on one with a colon.
_UNSUPPORTED_NAME_PATTERN = re.compile(r"(/[._]|:)[^/]*$")
_HIDDEN_FOLDER_PATTERN = re.compile(r"/[._][^/]*/")


def _resolve_readable_paths(log: Folder) -> tuple[list[Folder], dict[str, str]]:
    """Return the paths to read, and a mapping from each scratch copy to its original path."""
    root = log.plain_path()
    relative_paths = [path.removeprefix(root) for path, size in log.files() if size]
    part_files = {
        root + relative_path: Folder(log.spark, log.path + relative_path)
        for relative_path in relative_paths
        if not _HIDDEN_FOLDER_PATTERN.search(relative_path)
        and not relative_path.endswith("/_SUCCESS")
    }
    if not (
        unsupported_paths := list(filter(_UNSUPPORTED_NAME_PATTERN.search, part_files))
    ):
        return [log], {}
    scratch_folder = Folder.scratch(log.spark, "copies")
    for i, path in enumerate(unsupported_paths):
        part_files[path].copy_to(scratch_copy := scratch_folder / f"part-{i}")
        part_files[path] = scratch_copy
    return list(part_files.values()), {
        part_files[path].plain_path(): path for path in unsupported_paths
    }


def validate_log_lines(log: Folder) -> DataFrame:
    """Return non-empty data lines: ``file``, ``line_no``, ``raw_line``, any rejection ``reason``.

    A file with an invalid header or in a hidden subfolder yields only its first line.
    """
    input_paths, original_paths = _resolve_readable_paths(log)
    text_df = read_exactly(input_paths, "text", "value string", lineSep="\n")
    lines_df = materialize(
        text_df.selectExpr(
            f"{FILE_PATH_EXPR} AS file",
            "_metadata.file_block_start AS piece",
            "monotonically_increasing_id() AS place",
            r"regexp_replace(value, '\\r\\z', '') AS raw_line",
        )
    )
    starts_with_header_expr = f"min_by(raw_line = '{CAPTURE_HEADER}', place)"
    aggregations = aliased_columns(
        n="count(*)", first="min(place)", is_header=starts_with_header_expr
    )
    file_window = "OVER (PARTITION BY file ORDER BY piece)"
    splits_df = lines_df.groupBy("file", "piece").agg(*aggregations)
    original_paths_df = create_local_dataframe(
        log.spark, original_paths.items(), "file string, original string"
    )
    splits_df = splits_df.join(original_paths_df, "file", "left").selectExpr(
        "file",
        "piece",
        "coalesce(original, file) AS original",
        f"sum(n) {file_window} - n - first AS shift",
        f"first(is_header) {file_window} AS has_header",
    )
    numbered_df = lookup_join(
        lines_df, materialize(splits_df), ["file", "piece"], ["place"]
    )
    numbered_df = numbered_df.selectExpr(
        "original AS file", "place + shift AS line_index", "raw_line", "has_header"
    )
    return validate_lines(numbered_df).unionByName(
        reject_skipped_files(log, text_df, original_paths.values())
    )


def parse_log_samples(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into readings, numbered by ``seq`` from 1 across all files."""
    samples_df = with_rank(
        parse_capture_samples(lines_df), "seq", ["file", "line_no"], start=1
    )
    return samples_df.drop("file", "line_no")
