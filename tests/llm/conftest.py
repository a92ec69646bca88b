import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts():
    """Return synthetic texts that cover tokenization, casing and encoding edge cases."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "two\nwords ",
        "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ straße",
        "no\u00a0break\u2003em\u0085next\x1cfile\x00nul\u200bzero",
        "日本語のテキスト、句読点。🙂👩\u200d👩\u200d👧 e\u0301",
        "it's they'LL 1234567 3.14 ½ a_b   spaced\n\n\nout  ",
        "before<|endoftext|> after <|endoftext|><|endoftext",
        "a" * 20_001,
        "ab " * 70_000,
        " ".join(f"w{n * n % 9973}" for n in range(60_000)),
    ]


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a function that writes ``documents`` and ``labels`` tuples to a new data directory.

    Tuples may omit trailing fields, which are written as null.
    """

    def write_corpus(documents, labels=()):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, schema, rows in (
            ("documents", DOCUMENTS_SCHEMA, documents),
            ("labels", LABELS_SCHEMA, labels),
        ):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            pq.write_table(table, corpus_dir / f"{name}.parquet")
        return str(corpus_dir)

    return write_corpus
