"""Read a corpus stored as a folder of Parquet tables, and provide shared job settings."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from weatherstream.llm.tokens import Encoder

SEQUENCE_TOKENS = 4096
PSEUDONYM_KEY_ENV_VAR = "WEATHERSTREAM_PSEUDONYM_KEY"

_DEMO_KEY = "a public key for trial runs"
_FOLDS = 5

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from the corpus in `folder`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels must not be trained on."""
    return crc32(col("doc_id").cast("string")) % _FOLDS == 0


def storage_encoder() -> Encoder:
    """Load the lossless byte-level tokenizer used to store the corpus."""
    return Encoder.from_file("byte_bpe_50k.json", end_id=2)


def training_encoder() -> Encoder:
    """Load the word-level tokenizer used for training sequences."""
    return Encoder.from_file("word_bpe_49k.json", end_id=1)


def get_pseudonym_key() -> str:
    """Read the pseudonymisation key from the environment.

    If it is unset, warn and fall back to a public demo key that lets anyone reverse the pseudonyms.
    """
    if key := os.environ.get(PSEUDONYM_KEY_ENV_VAR):
        return key
    _log.warning(
        "%s is not set, so the pseudonyms protect nothing", PSEUDONYM_KEY_ENV_VAR
    )
    return _DEMO_KEY
