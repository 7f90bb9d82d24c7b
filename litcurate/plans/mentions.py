"""Annotate the current abstracts with disease mentions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.operators.mentions import find_mentions
from litcurate.plans.indexes import open_abstracts
from litcurate.plans.vocabulary import extract_vocabulary
from litcurate.scratch import observe
from litcurate.sinks.tables import save_table

log = logging.getLogger(__name__)


def tag_mentions(
    spark: SparkSession, ontology: str, archive: str, output: str
) -> DataFrame:
    """Locate the ontology's diseases in titles and abstracts and write them to `output/mentions`.

    `archive` is an archive of abstracts or a `.parquet` feed. Disease names from all ontology
    releases are matched.
    """
    disease_names = extract_vocabulary(spark, ontology, output)
    articles = open_abstracts(spark, archive).records().filter(~F.col("deleted"))
    mentions, observation = observe(
        find_mentions(disease_names, articles), mentions=F.count("*")
    )
    saved_mentions = save_table(mentions, f"{output}/mentions")
    log.info("found %(mentions)d mentions", observation.get)
    return saved_mentions
