"""Read and write directories of headerless text files."""

import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hearthlift.functions.expressions import named, text
from hearthlift.sources import storage
from hearthlift.sources.layouts import LINE, Layout

PART_FILES = "part*"

Reader = DataFrameReader | DataStreamReader

# Either a root path with one subdirectory per feed or run, or a mapping of feed or run names to path globs.
Locations = str | Mapping[str, str]


def read_lines(
    reader: Reader,
    source: Locations,
    layout: Layout,
    pattern: str = PART_FILES,
    **also: str,
) -> DataFrame:
    """Recursively read text files into a batch or streaming DataFrame with a ``raw_line`` column.

    If ``source`` is a root path, files whose names match ``pattern`` are read, and the layout's folder column is set
    to the first directory below the root; both ``tvonly`` and ``channel=tvonly`` yield ``tvonly``. If it maps names
    to globs, all matching files and directory contents are read under that name. Each glob must yield at least one file.

    ``also`` defines extra columns as SQL expressions. They may reference Spark's file ``_metadata`` and ``folder``,
    the file's directory relative to the root or to the part of its glob before the first wildcard.
    """
    if isinstance(source, str):
        root_name_sql = text(_get_glob_root(source).rpartition("/")[2])
        top_folder_sql = (
            f"substring_index(IF(folder = '', {root_name_sql}, folder), '/', 1)"
        )
        scans = [
            (
                f"substring_index({top_folder_sql}, '{layout.folder_column}=', -1)",
                _scan_text_files(reader, source, pattern),
            )
        ]
    else:
        if (
            not source
            or layout.known_folders
            and not set(source) <= set(layout.known_folders)
        ):
            raise ValueError(
                f"Name one or more of the sources {', '.join(layout.known_folders)}".rstrip()
            )
        scans = [
            (text(name), _scan_named_source(reader, name, path))
            for name, path in source.items()
        ]

    def select_lines(folder_sql: str, files_df: DataFrame) -> DataFrame:
        columns = {layout.folder_column: folder_sql} if layout.folder_column else {}
        return files_df.select(*named(**columns, **{LINE: "value"}, **also))

    return _union_balanced([select_lines(*scan) for scan in scans])


def read_records(
    reader: Reader,
    source: Locations,
    layout: Layout,
    pattern: str = PART_FILES,
    strict: bool = False,
) -> DataFrame:
    """Parse well-formed lines from ``read_lines`` into typed rows. In strict mode, a malformed line fails the job."""
    return layout.accepted(read_lines(reader, source, layout, pattern), strict)


def write_lines(lines_df: DataFrame, root: str, layout: Layout) -> None:
    """Write ``raw_line`` unchanged to a new directory, partitioned by the layout's folder column."""
    partition_cols = [layout.folder_column] if layout.folder_column else []
    if partition_cols and not layout.known_folders:
        # Avoid every task opening a file in every output directory. Range partitioning still splits large ones.
        lines_df = lines_df.repartitionByRange(
            *partition_cols, F.xxhash64(*lines_df.columns)
        )
    lines_df.select(*partition_cols, LINE).write.partitionBy(*partition_cols).text(root)


def write_delimited(df: DataFrame, root: str, layout: Layout) -> None:
    """Write typed rows in the layout's pipe-delimited format, with nulls as empty fields."""
    fields_sql = ", ".join(f"coalesce(string({name}), '')" for name in layout.fields)
    write_lines(
        df.withColumn(LINE, F.expr(f"concat_ws('|', {fields_sql})")), root, layout
    )


def _get_glob_root(path: str) -> str:
    return re.split(r"(?:^|/)[^/]*[*?\[{]", path)[0].rstrip("/") or (
        "/" if path.startswith("/") else "."
    )


def _scan_text_files(reader: Reader, path: str, pattern: str) -> DataFrame:
    files_df = reader.text(path, recursiveFileLookup=True, pathGlobFilter=pattern)
    root = (
        storage.as_uri(files_df.sparkSession, _get_glob_root(path))
        .replace(":///", ":/")
        .rstrip("/")
    )
    relative_path_sql = (
        f"substr(replace(_metadata.file_path, ':///', ':/'), {len(root) + 2})"
    )
    encoded_folder_sql = f"left({relative_path_sql}, length({relative_path_sql}) - length(_metadata.file_name) - 1)"
    return files_df.selectExpr(
        "value",
        "_metadata",
        f"url_decode(replace({encoded_folder_sql}, '+', '%2B')) AS folder",
    )


def _scan_named_source(reader: Reader, name: str, path: str) -> DataFrame:
    not_found_error = FileNotFoundError(f"The source {name} has no file at {path}")
    try:
        files_df = _scan_text_files(reader, path, "*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise not_found_error from error
    if not files_df.isStreaming and not files_df.inputFiles():
        raise not_found_error
    return files_df


def _union_balanced(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, because Spark analyses the whole plan at each step."""
    middle = len(dfs) // 2
    return (
        _union_balanced(dfs[:middle]).union(_union_balanced(dfs[middle:]))
        if middle
        else dfs[0]
    )
