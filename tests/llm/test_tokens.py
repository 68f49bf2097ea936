"""Token files, token counts and pieces against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk.llm import pieces, simple8b, token_counts, token_store


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=3000))
def test_coding_is_an_exact_round_trip(values):
    values = np.array(values, np.uint64)
    words, per_block = simple8b.encode(values)
    assert per_block.sum() == len(words)
    assert simple8b.decode(words).tolist() == values.tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, made_up, folder, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    token_store.write_token_files(made_up, folder, path, 1)
    read = {r.doc_id: r for r in token_store.read_token_files(spark, folder).collect()}
    start = 0
    for row in made_up.orderBy("doc_id").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        found = read.pop(row.doc_id)
        assert (found.start, found.n_tokens) == (start, len(ids))
        assert np.frombuffer(found.ids, "<u4").tolist() == ids
        start += len(ids)
    assert not read


def test_no_documents_make_no_files(spark, made_up, folder, tokenizers):
    token_store.write_token_files(made_up.limit(0), folder, f"{tokenizers}/word_bpe_49k.json", 1)
    assert token_store.read_token_files(spark, folder).collect() == []


def test_counts_in_flat_files_carry_over_blocks(spark, folder):
    import os

    os.makedirs(folder)
    rng = np.random.default_rng(4)
    expected = {}
    for name, lengths in {"a": [1, 1, 90, 3], "b": rng.integers(1, 40, 50).tolist(), "empty": []}.items():
        ids = np.concatenate([np.zeros(0, int), *(np.append(np.full(n - 1, 5), 9) for n in lengths)])
        if name == "b":
            ids, lengths = np.append(ids, [7, 7]), [*lengths, 2]  # left open at the end
        ids.astype("<u2").tofile(f"{folder}/{name}")
        expected |= {(name, i): n for i, n in enumerate(lengths)}
    counts = token_counts.count_tokens(spark, folder, ["a", "b", "empty"], 9, block_ids=16)
    assert {(r.file, r.document): r.n_tokens for r in counts.collect()} == expected


def test_pieces_match_the_library_and_spans_cover_the_text(made_up, tokenizers):
    import sentencepiece

    path = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {r.doc_id: r.text or "" for r in made_up.collect()}
    for row in pieces.encode_documents(made_up, path).collect():
        text = texts.pop(row.doc_id)
        assert row.ids == library.encode(text, add_eos=True)
        assert row.decoded == library.decode(row.ids)
        raw = text.encode()
        assert b"".join(raw[a:b] for a, b in zip(row.starts, row.ends)) == raw
    assert not texts


def test_character_map_normalises_like_the_library(tokenizers, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    with open(f"{tokenizers}/piece_bpe_32k.model", "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec)
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path / "mapped.model"
    path.write_bytes(model.SerializeToString())
    ours = pieces.Pieces(str(path))
    texts = ["", "  ", "ﬁne ①  Ａｂｃ　ｄ ㍿ ｶﾞ é ", "plain text"]
    ids, starts, ends, per_text = ours.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(per_text)[:-1])] == [ours.library.encode(t) for t in texts]
    first = texts[2].encode()
    at = int(per_text[:2].sum())
    assert first[starts[at]:ends[at]].decode().startswith("ﬁ")
