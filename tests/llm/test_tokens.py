import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from docharvest.llm import token_ids
from docharvest.llm.common import tokenizer_file
from docharvest.llm.token_counts import count_tokens
from tests.llm.conftest import ODD_ROWS

TEXTS = [
    "It's  a test,\n\n  isn't it? We'll see 12345 x²  ½ _a_b_ \t tab",
    "before<|endoftext|> after <|endoftext|>",
    "trailing space ",
    " leading  no-break　 wide \x1c\x1d odd\x85",
    "\n a b\n c  d",
    "é́ हिन्दी ไทย 日本語 🙂",
    "a" * 3000 + "1" * 500 + " " * 70,
]


def test_counts_equal_the_tokenizers_library(documents):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = [*ODD_ROWS, *((100 + i, t) for i, t in enumerate(TEXTS))]
    found = count_tokens(documents(rows), path).collect()
    library = Tokenizer.from_file(path)
    expected = {(i, len(library.encode(t or "", add_special_tokens=False).ids), len((t or "").encode())) for i, t in rows}
    assert {(r.doc_id, r.n_tokens, r.n_bytes) for r in found} == expected
    assert len(found) == len(rows)
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)
    assert count_tokens(documents([]), path).collect() == []


def test_ids_equal_the_tiktoken_library_and_decode_to_the_text(documents):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = [*ODD_ROWS, *((100 + i, t) for i, t in enumerate(TEXTS))]
    with open(path, "rb") as file:
        library = token_ids.encoding(file.read())
    assert isinstance(library, tiktoken.Encoding)
    found = token_ids.round_trip(documents(rows), path).collect()
    texts = {(i, t or "") for i, t in rows}
    assert {(r.doc_id, bytes(r.decoded).decode()) for r in found} == texts
    ids = {(i, tuple(library.encode_ordinary(t))) for i, t in texts}
    assert {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found} == ids
    encoded = token_ids.encode_documents(documents(rows), path)
    decoded = token_ids.decode_documents(encoded, path).collect()
    assert {(r.doc_id, bytes(r.decoded).decode()) for r in decoded} == texts
    assert token_ids.round_trip(documents([]), path).collect() == []


def test_cutting_a_long_text_changes_no_id():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        library = token_ids.encoding(file.read())
    text = " ".join(TEXTS * 20)
    parts = list(token_ids.safe_parts(text, 50))
    assert "".join(parts) == text and len(parts) > 50
    assert [i for p in parts for i in library.encode_ordinary(p)] == library.encode_ordinary(text)
