"""Label encoding for the fault classes."""

from pyspark.sql import DataFrame

from ripplewatch.operators.series import POSITION, SeriesAggregate, Series


def encode_labels(label_counts: DataFrame) -> DataFrame:
    """Add ``class_index`` and ``row_share`` to a table of ``n_rows`` per ``fault_label``.

    Classes are indexed in UTF-8 byte order. ``StringIndexer`` sorts by UTF-16 code units instead,
    so it can order the same labels differently from SQL.
    """
    classes = Series.whole(label_counts, ["fault_label"]).with_along(
        class_index=POSITION, row_share=SeriesAggregate("sum", "n_rows", "all")
    )
    return classes.derive(
        class_index="int(class_index)", row_share="n_rows / row_share"
    ).to_df()
