"""Split rulebook files into pages, and pages into overlapping chunks."""

import io
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    split,
    startswith,
    try_validate_utf8,
)

from meeplemill.functions.text import NOT_WHITE_SPACE, content_hash, words
from meeplemill.operators.joins import lookup_join
from meeplemill.session import task_count

CHUNK_WORDS = 500
OVERLAP_WORDS = 50
PDF_SIGNATURE = b"%PDF-"

CHUNK_COLUMNS = (
    "chunk_id",
    "game_slug",
    "source_file",
    "page",
    "chunk_index",
    "text",
    "token_count",
    "content_hash",
)

# Extracts the text of each page of a PDF file. Returns no pages if the file is corrupt.
PdfReader = Callable[[bytes], Sequence[str]]


def read_with_pypdf(content: bytes) -> list[str]:
    """Extract each page's text. This ``PdfReader`` needs the optional pypdf on the executors."""
    try:
        import pypdf
    except ImportError as exc:
        raise ImportError(
            "Reading PDF files needs pypdf: install meeplemill[pdf]."
        ) from exc
    try:
        return [
            page.extract_text() for page in pypdf.PdfReader(io.BytesIO(content)).pages
        ]
    except pypdf.errors.PyPdfError:
        return []


def is_pdf() -> Column:
    """Check whether a file's ``content`` starts with the PDF signature."""
    return startswith("content", lit(PDF_SIGNATURE))


def split_pages(files: DataFrame, pdf_reader: PdfReader | None = None) -> DataFrame:
    """Return (filename, page, text) for non-blank pages, keeping their original 1-based numbers.

    Files are decoded as UTF-8 and split on form feeds; invalid UTF-8 yields no rows. PDF files are
    parsed with ``pdf_reader`` instead, if provided. The pages are then repartitioned so that a very
    long rulebook is chunked and embedded in parallel.
    """
    text_pages = split(try_validate_utf8(col("content").cast("string")), "\f")
    parsed_files = files.withColumn("pages", text_pages)
    if pdf_reader is not None:
        parsed_pdfs = files.filter(is_pdf()).withColumn(
            "pages", _parse_pdf_pages(pdf_reader)
        )
        parsed_files = parsed_files.filter(~is_pdf()).union(parsed_pdfs)
    return (
        parsed_files.select(
            "filename", posexplode_outer("pages").alias("index", "text")
        )
        .filter(col("text").rlike(NOT_WHITE_SPACE))
        .select("filename", (col("index") + 1).alias("page"), "text")
        .repartition(task_count(files.sparkSession), "filename", "page")
    )


def with_token_count(pages: DataFrame) -> DataFrame:
    """Add ``token_count``, the number of words in ``text``."""
    return pages.withColumn("token_count", size(words("text")))


def cut_chunks(
    pages: DataFrame, chunk_size: int = CHUNK_WORDS, overlap: int = OVERLAP_WORDS
) -> DataFrame:
    """Split pages into chunks of (filename, page, chunk_index, text, token_count, content_hash).

    The sliding windows cover every word and never span pages. No chunk consists only of overlap.
    """
    max_offset = greatest(size("words") - overlap - 1, lit(0))
    offsets = sequence(lit(0), max_offset, lit(chunk_size - overlap))
    return (
        pages.select("filename", "page", words("text").alias("words"))
        .select("*", posexplode(offsets).alias("chunk_index", "start"))
        .withColumn(
            "text", concat_ws(" ", F.slice("words", col("start") + 1, chunk_size))
        )
        .withColumn("token_count", least(size("words") - col("start"), lit(chunk_size)))
        .withColumn("content_hash", content_hash("text"))
        .drop("words", "start")
    )


def split_registered_pages(
    files: DataFrame, registry: DataFrame, pdf_reader: PdfReader | None = None
) -> DataFrame:
    """Run ``split_pages`` once per registered file, even if multiple slugs reference it."""
    registered_files = lookup_join(files, registry, "filename", "left_semi", columns=())
    return split_pages(registered_files, pdf_reader)


def assign_chunks_to_slugs(file_chunks: DataFrame, registry: DataFrame) -> DataFrame:
    """Replicate a file's chunks for each of its slugs, with ids ``slug:page:chunk_index``."""
    chunks = (
        lookup_join(file_chunks, registry, "filename", columns=["slug"])
        .withColumnsRenamed({"slug": "game_slug", "filename": "source_file"})
        .withColumn("chunk_id", concat_ws(":", "game_slug", "page", "chunk_index"))
    )
    return chunks.select(
        *CHUNK_COLUMNS, *(c for c in chunks.columns if c not in CHUNK_COLUMNS)
    )


def _parse_pdf_pages(reader: PdfReader) -> Column:
    @arrow_udf("array<string>")
    def extract_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [reader(content.as_py()) for content in batch], pa.list_(pa.string())
            )

    return extract_pages("content")
