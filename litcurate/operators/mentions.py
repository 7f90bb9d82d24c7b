"""Find mentions of ontology disease names in article titles and abstracts.

A join first narrows each article to the few candidate names whose tokens it all contains. A single
pass over the article's tokens then locates those names in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from litcurate.functions.terms import phrase_clauses
from litcurate.functions.text import FOLDING_MAP, spaced_tokens
from litcurate.operators.corpus import TEXT_FIELDS, tokenize_articles
from litcurate.operators.joins import lookup_join, size_aware_join
from litcurate.operators.search import find_articles
from litcurate.scratch import materialize
from litcurate.sources.documents import to_arrow_batches

_MENTION_SCHEMA = (
    "pmid long, start_offset int, end_offset int, mention string, disorder_id long"
)

_ASCII_FOLDING_TABLE = str.maketrans(FOLDING_MAP)
_TOKEN_CHARS = "A-Za-z0-9" + "".join(
    char for char, folded in FOLDING_MAP.items() if folded.isalnum()
)
_COMBINING_MARKS = "".join(char for char, folded in FOLDING_MAP.items() if not folded)
# Matches one token in the text before ASCII folding, including its combining marks.
_TOKEN_PATTERN = re.compile(f"[{_TOKEN_CHARS}][{_TOKEN_CHARS}{_COMBINING_MARKS}]*")


def _find_name_spans(
    text: str, name_to_id: dict[tuple[str, ...], int]
) -> Iterator[tuple[int, int, int]]:
    """Yield `(start, end, disorder_id)` for each name in `text`, using leftmost-longest matching."""
    lengths_by_first_token = defaultdict(set)
    for name in name_to_id:
        lengths_by_first_token[name[0]].add(len(name))
    token_matches = list(_TOKEN_PATTERN.finditer(text))
    tokens = tuple(
        match[0].translate(_ASCII_FOLDING_TABLE).lower() for match in token_matches
    )
    end_index = 0
    for index, token in enumerate(tokens):
        if index >= end_index and token in lengths_by_first_token:
            ngrams = (
                tokens[index : index + length]
                for length in lengths_by_first_token[token]
            )
            if name := max(
                filter(name_to_id.__contains__, ngrams), key=len, default=None
            ):
                end_index = index + len(name)
                yield token_matches[index].start(), token_matches[
                    end_index - 1
                ].end(), name_to_id[name]


def _extract_article_mentions(article: dict) -> Iterator[tuple]:
    name_to_id = {
        tuple(name["term"].split()): name["disorder_id"] for name in article["names"]
    }
    offset = 0
    for field in TEXT_FIELDS:
        text = article[field] or ""
        for start, end, disorder_id in _find_name_spans(text, name_to_id):
            yield article["pmid"], offset + start, offset + end, text[
                start:end
            ], disorder_id
        offset += len(text) + 1


def find_mentions(vocabulary: DataFrame, articles: DataFrame) -> DataFrame:
    """Return one row per phrase match of a vocabulary `name` in a title or abstract.

    Mentions never overlap. Offsets count code points in the title and abstract joined by a space,
    and the end is exclusive. Names with identical tokens resolve to their smallest id. Names with
    no id or no tokens are skipped.
    """
    term = F.trim(spaced_tokens(F.col("name"))).alias("term")
    grouped_by_term = vocabulary.dropna(subset=["disorder_id"]).groupBy(term)
    phrases = materialize(
        grouped_by_term.agg(F.min("disorder_id").alias("disorder_id"))
    )
    candidates = materialize(
        find_articles(phrases, tokenize_articles(articles), phrase_clauses)
    )
    names = F.collect_list(F.struct("term", "disorder_id")).alias("names")
    names_per_article = (
        size_aware_join(candidates, phrases, ["term"]).groupBy("pmid").agg(names)
    )

    schema = StructType.fromDDL(_MENTION_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (article for batch in batches for article in batch.to_pylist())
        return to_arrow_batches(
            (row for article in records for row in _extract_article_mentions(article)),
            arrow_schema,
        )

    texts = articles.select("pmid", *TEXT_FIELDS)
    return lookup_join(texts, names_per_article, ["pmid"], sparse=True).mapInArrow(
        extract_mentions, schema
    )
