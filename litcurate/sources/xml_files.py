"""Parse ontology, article set, search summary and full-text XML files.

Spark's XML reader keeps the leading records of a truncated file and misses an element nested in
one of the same name, and its XPath functions fail the job on a malformed document. Documents are
therefore streamed through the standard library parser, which never fetches an external DTD.
"""

import io
import re
import sys
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcurate.functions.text import remove_suffix
from litcurate.sources.documents import (
    ACCEPTED,
    EMPTY,
    MALFORMED,
    DocumentRejectedError,
    parse_documents,
    rejected,
)

NO_COUNT = "no_count"
NOT_INTEGER = "not_integer"

# Record tag and field XPaths for article sets.
_ARTICLE_TAG = "PubmedArticle"
_PMID_XPATH = "MedlineCitation/PMID"
_DESCRIPTION_XPATH = "MedlineCitation/Article"
_TITLE_XPATH = f"{_DESCRIPTION_XPATH}/ArticleTitle"

_IDENTIFIER_PATTERN = re.compile("[0-9]{1,18}")
_YEAR_PATTERN = re.compile("[0-9]{4}")
_INTEGER_PATTERN = re.compile("[+-]?[0-9]{1,18}")
_DECLARED_ENCODING_PATTERN = re.compile(
    rb"""<\?xml[^>]*\sencoding\s*=\s*["']([\w.-]+)"""
)


def _parse_identifier(text: str) -> int | None:
    return int(text) if _IDENTIFIER_PATTERN.fullmatch(text) else None


def _iter_events(
    stream: BinaryIO, decoded: bool
) -> Iterator[tuple[str, Element, list[Element]]]:
    """Yield `(event, element, ancestors)` for the start and end of each element.

    A document already `decoded` into a string column is UTF-8 regardless of its declared encoding.
    """
    ancestors: list[Element] = []
    try:
        encoding_match = (
            None if decoded else _DECLARED_ENCODING_PATTERN.match(stream.read(256))
        )
        stream.seek(0)
        source = (
            io.TextIOWrapper(stream, encoding_match[1].decode(), newline="")
            if encoding_match
            else stream
        )
        parser = ElementTree.XMLParser(encoding="utf-8" if decoded else None)
        for event, element in ElementTree.iterparse(source, ("start", "end"), parser):
            if event == "end":
                ancestors.pop()
            yield event, element, ancestors
            if event == "start":
                ancestors.append(element)
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        raise DocumentRejectedError from error


def _parse_disorders(stream: BinaryIO, decoded: bool) -> Iterator[tuple]:
    position = 0
    disorder_stack: list[tuple[int, int | None]] = []
    for event, element, ancestors in _iter_events(stream, decoded):
        if element.tag != "Disorder":
            continue
        if event == "start":
            position += bool(ancestors)
            disorder_stack.append((position, _parse_identifier(element.get("id", ""))))
        elif ancestors:
            disorder_position, disorder_id = disorder_stack.pop()
            parent_id = disorder_stack[-1][1] if disorder_stack else None
            yield disorder_position, disorder_id, parent_id, element.findtext(
                "Name"
            ) or None
            ancestors[-1].remove(element)


def _iter_root_children(stream: BinaryIO, decoded: bool) -> Iterator[Element]:
    """Yield each fully parsed child of the root, removing it from the tree."""
    for event, element, ancestors in _iter_events(stream, decoded):
        if event == "end" and len(ancestors) == 1:
            ancestors[0].remove(element)
            yield element


def _articles(
    stream: BinaryIO, decoded: bool
) -> Iterator[tuple[int, int | None, Element]]:
    """Yield `(position, pmid, element)` for each article in an article set."""
    articles = (
        child
        for child in _iter_root_children(stream, decoded)
        if child.tag == _ARTICLE_TAG
    )
    for position, article in enumerate(articles, start=1):
        yield position, _parse_identifier(
            article.findtext(_PMID_XPATH, "").strip()
        ), article


def _extract_text(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext())


def _parse_articles(stream: BinaryIO, decoded: bool, with_xml: bool) -> Iterator[tuple]:
    for position, pmid, article in _articles(stream, decoded):
        xml = _serialise(article) if with_xml else None
        yield position, pmid, _extract_text(article.find(_TITLE_XPATH)), xml


def _parse_descriptions(stream: BinaryIO, decoded: bool) -> Iterator[tuple]:
    for position, pmid, article in _articles(stream, decoded):
        description = next(article.iterfind(_DESCRIPTION_XPATH), Element("Article"))
        sections = list(
            map(_extract_text, description.iterfind("Abstract/AbstractText"))
        )
        year = (_extract_text(description.find("Journal//PubDate/Year")) or "").strip()
        yield (
            position,
            pmid,
            _extract_text(description.find("ArticleTitle")),
            " ".join(sections) if sections else None,
            _extract_text(description.find("Journal/Title")),
            int(year) if _YEAR_PATTERN.fullmatch(year) else None,
            _serialise(article) if pmid is None else None,
        )


def _parse_body(stream: BinaryIO) -> Iterator[tuple[str]]:
    text = None
    for child in _iter_root_children(stream, decoded=False):
        if text is None and child.tag == "body":
            text = " ".join(child.itertext())
    yield (text or "",)


def _serialise(element: Element) -> str:
    element.tail = None
    try:
        # Escape carriage returns, which XML parsers would otherwise normalise to line feeds.
        return ElementTree.tostring(element, encoding="unicode").replace("\r", "&#13;")
    except RecursionError:
        sys.setrecursionlimit(2 * sys.getrecursionlimit())
        return _serialise(element)


def _parse_count(stream: BinaryIO, decoded: bool, tag: str) -> Iterator[tuple[int]]:
    text = None
    for child in _iter_root_children(stream, decoded):
        if text is None and child.tag == tag:
            text = (child.text or "").strip()
    if not text:
        raise DocumentRejectedError(NO_COUNT)
    if not _INTEGER_PATTERN.fullmatch(text):
        raise DocumentRejectedError(NOT_INTEGER)
    yield (int(text),)


def _parse_no_records(stream: BinaryIO, decoded: bool) -> Iterator[tuple]:
    for event, element, ancestors in _iter_events(stream, decoded):
        if event == "end" and ancestors:
            ancestors[-1].remove(element)
    return iter(())


def _is_string_column(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes).get(column) == "string"


def parse_ontology(files: DataFrame) -> DataFrame:
    """Return a `verdict` row per file and a record per `Disorder` at any depth below the root.

    `position` follows start-tag order, `parent_id` is the id of the nearest ancestor disorder,
    and `name` is the text of the first direct `Name` child, or null if that is missing or empty.
    """
    parser = partial(_parse_disorders, decoded=_is_string_column(files, "content"))
    record_schema = "position int, disorder_id long, parent_id long, name string"
    return parse_documents(
        files, "content", parser, record_schema, ["file_name", "released"]
    )


def parse_article_sets(article_sets: DataFrame, with_xml: bool = True) -> DataFrame:
    """Return a `verdict` row per article set and a record per article directly under its root.

    `pmid` is null for records without a valid id. Serialisation dominates the cost, so pass
    `with_xml=False` unless `article_xml` will be stored.
    """
    parser = partial(
        _parse_articles,
        decoded=_is_string_column(article_sets, "xml_text"),
        with_xml=with_xml,
    )
    record_schema = "position int, pmid long, title string, article_xml string"
    return parse_documents(
        article_sets, "xml_text", parser, record_schema, ["file_name"]
    )


def parse_article_descriptions(article_sets: DataFrame) -> DataFrame:
    """Parse like `parse_article_sets`, adding each article's abstract, journal and publication year.

    `article_xml` is populated only for records without a pmid, so that they can be quarantined.
    """
    parser = partial(
        _parse_descriptions, decoded=_is_string_column(article_sets, "xml_text")
    )
    record_schema = (
        "position int, pmid long, title string, abstract string, journal string, pub_year int, "
        "article_xml string"
    )
    return parse_documents(
        article_sets, "xml_text", parser, record_schema, ["file_name", "fetched_at"]
    )


def parse_full_texts(files: DataFrame) -> DataFrame:
    """Return a `verdict` row per file and one record with the text of the root's first `body` child.

    Tags are treated as spaces. An article without a body produces an empty string.
    """
    return parse_documents(files, "content", _parse_body, "body string", ["file_path"])


def find_malformed_files(files: DataFrame, column: str) -> DataFrame:
    """Return the files that are empty or not well-formed XML, in the `documents.rejected` format."""
    parser = partial(_parse_no_records, decoded=_is_string_column(files, column))
    return rejected(
        parse_documents(files, column, parser, "none int", ["file_name"]), "file_name"
    )


def _parse_summaries(summaries: DataFrame, tag: str) -> DataFrame:
    parser = partial(
        _parse_count, decoded=_is_string_column(summaries, "xml_text"), tag=tag
    )
    return parse_documents(summaries, "xml_text", parser, "count long", ["file_name"])


def unusable_summaries(summaries: DataFrame, tag: str = "Count") -> DataFrame:
    """Return the summaries without a valid count, in the `documents.rejected` format."""
    return rejected(_parse_summaries(summaries, tag), "file_name")


def search_counts(
    summaries: DataFrame, tag: str = "Count", default: int | None = 0
) -> DataFrame:
    """Extract each summary's hit count from the root's first `tag` child, or use `default`.

    `status` reports the parse outcome: 'ok', 'malformed', 'no_count' or 'not_integer'.
    """
    verdict = F.col("verdict")
    status = F.when(verdict == EMPTY, MALFORMED).otherwise(
        F.coalesce(verdict, F.lit(ACCEPTED))
    )
    # Keep one row per summary: the parsed record if accepted, the verdict row if rejected.
    parse_results = _parse_summaries(summaries, tag).filter(
        ~verdict.eqNullSafe(ACCEPTED)
    )
    return parse_results.select(
        "file_name",
        remove_suffix(F.col("file_name"), ".xml").alias("disease"),
        F.coalesce("count", F.lit(default)).alias("hit_count"),
        status.alias("status"),
    )
