"""Small test corpora and shared helpers. All texts are synthetic."""

import hashlib
import json
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from holdfast.llm.vocabulary import Vocabulary

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\tWORDS \n",
    "ÀB àb İstanbul \u212aelvin straße",
    "no\u00a0break\u2003em\u0085next\x1csep\x00nul",
    "😀 emoji 👩\u200d👩\u200d👧 and 漢字かな \ufeffmark",
    "it's we'll they're 'quoted' I'M ''s !'d",
    "line\nline\n\nline\n \n \nline\r\nline",
]


def table(spark, rows, schema="doc_id bigint, text string", partitions=3):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).repartition(partitions)


def create_docs_with_ids(spark, texts):
    return table(spark, list(enumerate(texts)))


def add_conflicting_columns(df, *names):
    """Add columns that collide with output and intermediate column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("clash") for name in (*names, "row", "count", "a.b c")}
    )


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed, n_words, n_distinct=5_000):
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(n_distinct), k=n_words)
    )


def remove_spans(text, spans):
    offsets = [
        0,
        *(offset for span in spans for offset in (span.start, span.end)),
        len(text),
    ]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def build_random_tokenizers(seed, special_tokens=("<a>", "<a>b", "ll>")):
    """Build a Vocabulary and a matching reference tokenizer from random BPE merges.

    The merges use a tiny alphabet to produce many rank ties and unreachable tokens.
    """
    rng = random.Random(seed)
    token_to_id = {
        char: token_id
        for token_id, char in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))
    }
    tokens = ["a", "b", "l", "Ġ", "Ċ", "'", "<"]
    merges = []
    while len(merges) < 60:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 3 for token in tokens], k=2
        )
        if left + right not in token_to_id:
            token_to_id[left + right] = len(token_to_id)
            tokens.append(left + right)
            merges.append((left, right))
    tokenizer = Tokenizer(models.BPE(token_to_id, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    tokenizer.add_special_tokens(list(special_tokens))
    return Vocabulary.from_json(tokenizer.to_str()), tokenizer


def override_tokenizer_json(tokenizer, **overrides):
    return json.dumps(json.loads(tokenizer.to_str()) | overrides)


def generate_random_strings(seed, fragments, count, fragment_limit=14):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


# Fragments that exercise token boundary edge cases in byte-level BPE.
FRAGMENTS = [*" \n\t'!<|1", "  ", "'s", "'ll", "'re", "'v", "e", "l", "the"]
FRAGMENTS += ["é", "\u00a0", "\u3000", "😀", "½", "<|endoftext|>"]
SMALL_FRAGMENTS = [*"aaabbll '\n<>", "<a>", "ll>"]
