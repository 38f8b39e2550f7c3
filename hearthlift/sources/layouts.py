"""Record layouts and parsing for the headerless, pipe-delimited files that suppliers deliver."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthlift.columns import CHANNELS, CODED_COLUMNS, ID_COLUMN
from hearthlift.functions.expressions import named, texts
from hearthlift.functions.parsing import split_fields, to_integer, to_number

LINE = "raw_line"


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Split ``raw_line`` into a new ``fields`` array column."""
    # The generator blocks predicate pushdown, so each line is split once regardless of how many filters follow.
    return lines_df.selectExpr("*", f"explode(array({split_fields(LINE)})) AS fields")


@dataclass(frozen=True)
class Layout:
    """The record layout of a delimited text file.

    ``fields`` maps each field name, in order, to its parser, or to None to keep the raw string.
    ``folder_column`` is the column for the source directory name; if ``known_folders`` is set, lines from
    other directories are rejected. Extra trailing fields are ignored.
    """

    fields: Mapping[str, Callable[[str], str] | None]
    folder_column: str | None = None
    known_folders: tuple[str, ...] = ()

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add the typed fields, plus the rejection ``reason`` and first invalid ``field_no``, if any."""
        field_exprs, invalid_cases = {}, []
        for index, (name, parser) in enumerate(self.fields.items()):
            raw_field = f"get(fields, {index})"
            field_exprs[name] = parser(raw_field) if parser else raw_field
            if parser:
                invalid_cases.append(
                    f"WHEN {field_exprs[name]} IS NULL THEN {index + 1}"
                )
        first_invalid_field = (
            f"CASE {' '.join(invalid_cases)} END" if invalid_cases else "int(NULL)"
        )

        reject_rules = {}
        if self.known_folders:
            is_known_folder = f"{self.folder_column} IN ({texts(self.known_folders)})"
            reject_rules[f"unknown_{self.folder_column}"] = (
                f"({is_known_folder}) IS NOT TRUE"
            )
        reject_rules["too_few_fields"] = f"size(fields) < {len(self.fields)}"
        reject_rules["bad_number"] = f"{first_invalid_field} IS NOT NULL"
        reason_expr = "CASE {} END".format(
            " ".join(
                f"WHEN {condition} THEN '{name}'"
                for name, condition in reject_rules.items()
            )
        )

        return (
            with_fields(lines_df)
            .select("*", *named(**field_exprs, reason=reason_expr))
            .selectExpr(
                "* EXCEPT (fields)",
                f"IF(reason = 'bad_number', {first_invalid_field}, NULL) AS field_no",
            )
        )

    def accepted(self, lines_df: DataFrame, strict: bool = False) -> DataFrame:
        """Return valid lines as typed rows. In strict mode, any invalid line fails the job."""
        is_valid = "reason IS NULL"
        if strict:
            is_valid = f"IF({is_valid}, true, raise_error(concat('Rejected line (', reason, '): ', {LINE})))"
        return self.parse(lines_df).filter(is_valid).drop(LINE, "reason", "field_no")

    def rejected(self, lines_df: DataFrame) -> DataFrame:
        """Return the raw lines that ``accepted`` drops, with their ``reason`` and ``field_no``."""
        return self.parse(lines_df).filter("reason IS NOT NULL").drop(*self.fields)


EXPOSURE_FEED = Layout(
    dict.fromkeys([ID_COLUMN, "dma", "first_exposed_ts", "last_exposed_ts"]),
    folder_column="channel",
    known_folders=CHANNELS,
)

LIFT_REPLICATES = Layout(
    {
        "itr_idx": None,
        "exposed_response_rate": to_number,
        "nonexposed_response_rate": to_number,
        "lift": to_number,
    },
    folder_column="run_id",
)

PRESCORED_FILE = Layout(
    {
        ID_COLUMN: None,
        **dict.fromkeys(CODED_COLUMNS, to_integer),
        **dict.fromkeys(CHANNELS),
        "exposurestatus": to_integer,
        "predict": to_integer,
        "p0": to_number,
        "p1": to_number,
    }
)
