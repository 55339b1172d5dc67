import os

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyshelf.llm.frames import BROADCAST_BYTES_CONF
from tallyshelf.llm.vocabulary import BYTE_BPE, WORD_BPE, Vocabulary


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from tuples."""

    def create_df(records, columns="doc_id long, text string"):
        schema = to_arrow_schema(StructType.fromDDL(columns))
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in records], schema
            )
        )

    return create_df


@pytest.fixture(scope="session")
def byte_bpe():
    return Vocabulary.named(BYTE_BPE, os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def word_bpe():
    return Vocabulary.named(WORD_BPE, os.environ["TOKENIZER_DIR"])


@pytest.fixture
def no_broadcasts(spark, configure):
    """Disable broadcast joins so that every join uses its large-table strategy."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.conf.set(BROADCAST_BYTES_CONF, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_CONF)
