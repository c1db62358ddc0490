"""Column helpers that isolate a caller's columns from an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class ColumnAliaser:
    """Renames a DataFrame's columns to temporary aliases to avoid name collisions inside an operator.

    ``input_cols`` maps the operator's internal column names to the source columns it reads.
    """

    def __init__(self, rows: DataFrame, **input_cols: str):
        self._names = rows.columns
        self.carried = [f"_carried{index}" for index in range(len(self._names))]
        internal_cols = (
            F.col(self.alias_of(source)).alias(name)
            for name, source in input_cols.items()
        )
        self.rows = rows.toDF(*self.carried).select("*", *internal_cols)

    def alias_of(self, name: str) -> str:
        if name not in self._names:
            raise ValueError(f"There is no column {name!r} among {self._names}")
        return self.carried[self._names.index(name)]

    def restore(self, rows: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original columns and append ``added_cols``, which replace any columns of the same name."""
        alias_pairs = zip(self.carried, self._names)
        return rows.select(
            *(
                F.col(alias).alias(name)
                for alias, name in alias_pairs
                if name.lower() not in added_cols
            ),
            *added_cols,
        )


def pick(rows: DataFrame, **input_cols: str) -> DataFrame:
    """Select only an operator's input columns, renamed to their internal names."""
    return ColumnAliaser(rows, **input_cols).rows.select(*input_cols)


def text_or_empty(text: Column | str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with the empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))
