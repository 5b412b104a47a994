"""Apply a record extractor to a DataFrame of HTML pages."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from lingomart.crawl.dom import get_attribute_values, parse_html
from lingomart.session import SMALL_ARROW_BATCH_SETTINGS, apply_defaults

Extractor = Callable[..., Iterable[tuple | dict]]

LINK_SCHEMA = "href string"

# Until they are returned to the JVM, a page's records use many times the memory of its HTML. Cap
# the pages and HTML bytes that a worker processes at once, regardless of Spark's batch size.
_PAGES_PER_SLICE = 128
_BYTES_PER_SLICE = 2 * 2**20


def extract_pages(
    pages: DataFrame,
    extractor: Extractor,
    record_schema: StructType | str,
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Replace each page's ``html`` with a ``records`` array and an ``error``, without a shuffle.

    ``extractor`` receives the HTML, followed by the columns named in ``arguments``, and returns
    tuples or dicts matching ``record_schema``. A page with null HTML has no records. If the
    extractor raises, that page gets no records and an ``error``; other pages are unaffected.

    ``SMALL_ARROW_BATCH_SETTINGS`` is applied unless the session already sets a byte limit for Arrow
    batches. The limit stays set, because Spark reads it only when the result is computed.
    """
    apply_defaults(pages.sparkSession, SMALL_ARROW_BATCH_SETTINGS)
    if isinstance(record_schema, str):
        record_schema = StructType.fromDDL(record_schema)
    record_type = to_arrow_type(record_schema)

    def extract_page(
        html: str | None, *extra_args: object
    ) -> tuple[pa.Array, str | None]:
        try:
            records = [] if html is None else list(extractor(html, *extra_args))
            return pa.array(records, record_type), None
        except Exception as error:
            return pa.array([], record_type), repr(error)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_split_batch, batches)):
            inputs = zip(*(batch[name].to_pylist() for name in ("html", *arguments)))
            records, errors = zip(*(extract_page(*values) for values in inputs))
            offsets = list(accumulate(map(len, records), initial=0))
            records_by_page = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays(records)
            )
            yield (
                batch.drop_columns(["html"])
                .append_column("records", records_by_page)
                .append_column("error", pa.array(errors, pa.string()))
            )

    schema = StructType(list(pages.drop("html").schema))
    schema.add("records", ArrayType(record_schema)).add("error", "string")
    return pages.mapInArrow(extract_batches, schema)


def explode_page_records(extracted: DataFrame, position: str = "pos") -> DataFrame:
    """Explode ``extract_pages`` output to one row per record, with its 1-based position in the page."""
    records = extracted.select("*", F.posexplode("records").alias("_index", "_record"))
    page_columns = extracted.drop("records", "error").columns
    return records.select(
        *page_columns, (F.col("_index") + 1).alias(position), "_record.*"
    )


def get_failed_pages(extracted: DataFrame) -> DataFrame:
    """Return the pages that failed extraction, with their ``error``."""
    return extracted.where(F.col("error").isNotNull()).drop("records")


def list_links(html: str) -> list[tuple[str]]:
    """Extract the unresolved ``href`` of every link as ``LINK_SCHEMA`` records."""
    return [
        (href,) for href in get_attribute_values(parse_html(html).iter("a"), "href")
    ]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices, ending each as soon as it reaches the page or byte limit."""
    start = n_bytes = 0
    for stop, size in enumerate(pc.binary_length(batch["html"]).to_pylist(), 1):
        n_bytes += size or 0
        if n_bytes >= _BYTES_PER_SLICE or stop in (
            start + _PAGES_PER_SLICE,
            batch.num_rows,
        ):
            yield batch.slice(start, stop - start)
            start, n_bytes = stop, 0
