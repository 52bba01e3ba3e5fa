"""Read and write the editable topic dictionary, a UTF-8 CSV with the header ``topic,keyword``."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark import schemas
from scholarspark.functions.text import empty_to_null
from scholarspark.runtime.records import from_records

# Seed dictionary for a new warehouse: maps each topic to the keyword matched against titles.
DEFAULT_KEYWORDS = {
    "Artificial Intelligence": "artificial intelligence",
    "Generative AI": "generative ai",
    "Large Language Models": "large language model",
    "Natural Language Processing": "natural language processing",
    "Computer Vision": "computer vision",
    "Deep Learning": "deep learning",
    "Machine Learning": "machine learning",
    "Reinforcement Learning": "reinforcement learning",
    "Robotics": "robotics",
}

# RFC 4180, as exported by spreadsheets: quotes are doubled; backslashes and surrounding whitespace are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_default_dictionary(spark: SparkSession) -> DataFrame:
    entries = [
        {"topic": topic, "keyword": keyword}
        for topic, keyword in DEFAULT_KEYWORDS.items()
    ]
    return from_records(spark, entries, schemas.DICTIONARY)


def save_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write a dictionary as CSV to a new folder for editing. A typical dictionary fits in a single file."""
    dictionary.select(*schemas.DICTIONARY.names).hint("rebalance").write.csv(
        path, quoteAll=True, **_CSV_OPTIONS
    )


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary file or folder. Empty values become null; all others are preserved exactly."""
    entries = spark.read.csv(
        path, schema=schemas.DICTIONARY, multiLine=True, **_CSV_OPTIONS
    )
    return entries.select(
        *(empty_to_null(name).alias(name) for name in schemas.DICTIONARY.names)
    )
