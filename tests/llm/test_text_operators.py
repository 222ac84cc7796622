"""Text operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import pickle
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetstream.llm import (bytebpe, jaccard, lines, packing, pii, shingles, substrings, tokencount,
                             toxicity)

ODD_TEXTS = [None, "", " \n\t", "one", "é́\x00  x", "🙂" * 50, "a" * 5_000, "ha" * 300 + " ha"]


def _documents(spark, texts, **more):
    rows = [(k, t) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({name: F.lit(value) for name, value in more.items()})


def _prose(seed, words, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def test_encoding_equals_tiktoken_and_decodes_to_the_same_bytes(spark):
    import tiktoken

    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    ranks = bytebpe.read_ranks(bytebpe.rank_file())
    expected = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD_TEXTS, "It's  two\n\n lines, naïve 中文 <|endoftext|> 12345"]
    df = _documents(spark, texts, token_ids="an older column")
    out = bytebpe.decode(bytebpe.encode(df, bytebpe.rank_file(), ends="ends"), bytebpe.rank_file())
    for row in out.collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == expected.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert not text or row.ends[-1] == len(text)
    assert bytebpe.encode(df.limit(0), bytebpe.rank_file()).count() == 0
    both = bytebpe.encode_and_decode(df.withColumn("n", F.lit(1)), bytebpe.rank_file())
    assert both.columns == ["doc_id", "n", "token_ids", "decoded"]
    assert sorted(both.drop("n").collect()) == sorted(out.select("doc_id", "token_ids", "decoded").collect())
    assert bytebpe.encode_and_decode(df.limit(0), bytebpe.rank_file()).count() == 0


def test_a_list_cut_inside_a_character_decodes_to_its_bytes(spark):
    df = bytebpe.encode(_documents(spark, ["🙂"]), bytebpe.rank_file())
    first = df.withColumn("token_ids", F.slice("token_ids", 1, 1))
    data = bytes(bytebpe.decode(first, bytebpe.rank_file()).first().decoded)
    assert data and "🙂".encode().startswith(data)


def test_token_counts_equal_a_unigram_tokenizer(spark):
    from tokenizers import Tokenizer, models

    scores = tokencount.piece_scores(tokencount.piece_file())
    whole = Tokenizer(models.Unigram([("<unk>", -99.0), *scores.items()], unk_id=0))
    texts = [None, "", "Hello  there, world", " two words", _prose(1, 300), "indivisible" * 40]
    got = tokencount.with_token_counts(_documents(spark, texts), scores)
    for row in got.collect():
        words = re.findall(r" ?\S+|\s", texts[row.doc_id] or "")
        assert row.n_tokens == sum(len(whole.encode(w.replace(" ", "▁")).ids) for w in words)


def test_words_are_split_together_but_for_long_and_rare_ones(monkeypatch):
    scores = tokencount.piece_scores(tokencount.piece_file())
    endings, unknown = tokencount.piece_endings(scores), min(scores.values()) - tokencount.UNKNOWN_PENALTY
    plain, alone = tokencount.count_pieces, set()
    monkeypatch.setattr(tokencount, "count_pieces", lambda words, *more: alone.update(words) or plain(words, *more))
    pick = random.Random(5)
    signs = ["a", "b", "the", "ing", "é", "ж", "{", "%", "\x00", "🙂", "▁", " ", "  ", "\n", "\u3000", "中", "x" * 70]
    texts = [None, ""] + ["".join(pick.choices(signs, k=pick.randrange(40))) for _ in range(3_000)]
    counter = tokencount.PieceCounter(scores)
    got = counter.texts(pa.array(texts)).tolist()
    words = [[w.replace(" ", "▁") for w in re.findall(r" ?\S+|\s", (t or "").replace("▁", " "))] for t in texts]
    found = plain({w for ws in words for w in ws}, endings, unknown)
    assert got == [sum(found[w] for w in ws) for ws in words]
    rare = {c for c in "".join(signs) if counter.trie.letter[ord(c)] > tokencount.TABLE_LETTERS}
    assert "中" in rare and not rare & set("ab{%é▁")
    hard = {w for ws in words for w in ws if len(w) > tokencount.BLOCK_LETTERS or rare & set(w)}
    # A text's first word is also split with a mark before it.
    assert hard and alone <= hard | {"▁" + w for w in hard} and hard <= alone


def test_piece_probabilities_follow_the_texts(spark):
    from collections import Counter

    from sentencepiece import SentencePieceProcessor

    path = tokencount.piece_file()
    texts = [None, "", "the cat and the dog", "the cat and the dog", "a zebra in the zoo"]
    counts = Counter(SentencePieceProcessor(model_file=path).encode(texts[3], out_type=str)
                     + SentencePieceProcessor(model_file=path).encode(texts[4], out_type=str))
    assert tokencount.fitted_scores(_documents(spark, texts), path) == tokencount.piece_scores(path, counts)
    empty = _documents(spark, texts).limit(0)
    scores = tokencount.fitted_scores(empty, path)
    assert scores == tokencount.piece_scores(path) and abs(sum(map(math.exp, scores.values())) - 1) < 1e-9
    assert tokencount.with_token_counts(empty, scores).count() == 0


def test_pieces_are_counted_a_bounded_number_of_words_at_a_time():
    from sentencepiece import SentencePieceProcessor

    model, held = SentencePieceProcessor(model_file=tokencount.piece_file()), []

    class Watched:
        def encode(self, words, **options):
            held.append(len(words))
            return model.encode(words, **options)

    texts = [" ".join(f"w{k}x{n}" for n in range(100)) for k in range(1_000)]
    counts = np.zeros(model.vocab_size(), np.int64)
    tokencount.add_pieces(counts, Watched(), pa.array(texts))
    assert len(held) > 1 and max(held) <= tokencount.JOINED_BLOCK
    assert counts.tolist() == np.bincount(sum(model.encode(texts), []), minlength=len(counts)).tolist()


def _scores_of_all(texts):
    """Piece scores with the pieces of every text counted one text at a time."""
    from collections import Counter

    from sentencepiece import SentencePieceProcessor

    path = tokencount.piece_file()
    model, counts = SentencePieceProcessor(model_file=path), Counter()
    for pieces in model.encode(texts, out_type=int):
        counts.update(map(model.id_to_piece, pieces))
    return tokencount.piece_scores(path, counts)


def test_piece_probabilities_count_every_text(spark):
    texts = [f"text {k} of  many,   " + _prose(k, 5, 9_000) + " " * (k % 4) for k in range(4_000)]
    texts += [t for t in ODD_TEXTS if t] + [" ", "  ", "   in", "a▁ b", "in \n  out"]
    assert tokencount.fitted_scores(_documents(spark, texts), tokencount.piece_file()) == _scores_of_all(texts)


def _scores_used(monkeypatch, job):
    """The scores that ``job`` counts tokens by; it ends there."""
    used = []

    def count(df, scores, **more):
        used.append(scores)
        raise StopIteration

    monkeypatch.setattr(tokencount, "with_token_counts", count)
    with pytest.raises(StopIteration):
        job()
    return used[0]


def _written(spark, folder, texts):
    _documents(spark, texts, source="a").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_packing_fits_its_tokens_on_every_document(spark, tmp_path, monkeypatch):
    texts = [_prose(k, 6, 9_000) for k in range(4_000)]
    folder = _written(spark, tmp_path, texts)
    assert _scores_used(monkeypatch, lambda: packing.packed_documents(spark, folder)) == _scores_of_all(texts)


def test_token_counts_are_fitted_on_every_document(spark, tmp_path, monkeypatch):
    texts = [_prose(k, 6, 9_000) for k in range(4_000)]
    folder = _written(spark, tmp_path, texts)
    got = _scores_used(monkeypatch, lambda: tokencount.document_token_counts(spark, folder))
    assert got == _scores_of_all(texts)


def test_the_pipeline_fits_its_tokens_on_every_document(spark, monkeypatch):
    import corpus_pipeline

    texts = [_prose(k, 6, 9_000) for k in range(4_000)]
    docs = _documents(spark, texts, source="a")
    got = _scores_used(monkeypatch, lambda: corpus_pipeline.pack_sequences(spark, docs, ""))
    assert got == _scores_of_all(texts)


def _without_repeats(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = {}
    for words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            seen[key] = seen.get(key, 0) + 1
    out = []
    for words in split:
        gone = {k + j for k in range(len(words) - window + 1)
                if seen[tuple(words[k:k + window])] > 1 for j in range(window)}
        out.append((b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(gone)))
    return out


@pytest.mark.parametrize("limit", [substrings.ANCHOR_LIMIT, 60])
def test_repeated_passages_go_wherever_they_stand(spark, monkeypatch, limit):
    monkeypatch.setattr(substrings, "ANCHOR_LIMIT", limit)  # 60 splits nearly every anchor
    passage = _prose(7, 50, 10_000)
    texts = [*ODD_TEXTS, "same " * 90, _prose(2, 200), _prose(2, 200), passage,
             *(f"{_prose(k, 30)} {passage} {_prose(k + 50, 20)}" for k in range(10, 16)),
             " ".join(passage.split()[:34]), " ".join(passage.split()[3:38])]
    df = _documents(spark, texts, n_words="an older column", at=1, id="x")
    got = substrings.drop_repeats(df).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in got] == _without_repeats(texts, 35)
    assert {(r.at, r.id) for r in got} == {(1, "x")}
    assert substrings.drop_repeats(df.limit(0)).count() == 0


def test_many_texts_are_hashed_together(monkeypatch):
    texts = [t for t in ODD_TEXTS if t] + [_prose(k, k % 90, 20) for k in range(400)]
    alone = [shingles.shingle_sets(pa.array([t]), 5)[0] for t in texts]
    plain, calls = shingles.sequence_hashes, []
    monkeypatch.setattr(shingles, "sequence_hashes", lambda *a: calls.append(a) or plain(*a))
    together = shingles.shingle_sets(pa.array(texts), 5)
    assert [s.tolist() for s in together] == [s.tolist() for s in alone]
    assert len(calls) <= 1 + sum(len(t.split()) < 5 for t in texts)

    full = [s for s in together if len(s)]
    values = jaccard.minhash(full)
    monkeypatch.setattr(jaccard, "HASHED_SHINGLES", 50)  # fewer than the longest text has
    assert (jaccard.minhash(full) == values).all()
    assert (np.concatenate([jaccard.minhash([s]) for s in full]) == values).all()


def test_a_piece_counter_is_sent_without_its_tables():
    scores = tokencount.piece_scores(tokencount.piece_file())
    sent = pickle.dumps(tokencount.PieceCounter(scores))
    assert len(sent) < 2 * len(pickle.dumps(scores))
    assert pickle.loads(sent).texts(pa.array(["Hello", None])).tolist()[1] == 0


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_equal_all_pairs(spark):
    def edited(text, count, seed):
        words, pick = text.split(), random.Random(seed)
        for _ in range(count):
            words[pick.randrange(len(words))] = f"new{pick.randrange(10 ** 6)}"
        return " ".join(words)

    base = [_prose(k, 150, 5_000) for k in range(6)]
    texts = [None, "", "a b", "a  b", "a b c", *base, base[0], base[0] + "\n",
             *(edited(base[k % 6], k % 7, k) for k in range(60))]
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else None)
    links = [{j for j, b in enumerate(sets) if j != i and a and b and _jaccard(a, b) >= 0.8}
             for i, a in enumerate(sets)]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min([least[i], *(least[j] for j in near)]) for i, near in enumerate(links)]
    got = jaccard.near_duplicates(_documents(spark, texts, copies=3)).orderBy("doc_id").collect()
    assert [(r.n_links, r.class_id) for r in got] == [(len(x), y) for x, y in zip(links, least)]
    kept = jaccard.keep_one(_documents(spark, texts)).collect()
    assert {r.doc_id for r in kept} == set(least)


#: Patterns of the fixed kinds as a reader would write them.
PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    doubled = sum(int(c) if k % 2 == 0 else 2 * int(c) - 9 * (int(c) > 4)
                  for k, c in enumerate(reversed(digits)))
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
            "card": 16 <= len(digits) <= 19 and doubled % 10 == 0,
            "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_is_found_and_masked(spark):
    # All addresses, numbers and keys here are made up for the test.
    texts = [*ODD_TEXTS, "mail a.b@c.example.org_d@e.example or +1 (201) 555-0123.", "1.2.3.4.5.6.7.8",
             "0001.255.256.7 and 10.0.0.255", "card 4111 1111 1111 1111, not 4111111111111112",
             "é\x01🙂 x@y.z\x02 1.1.1.1", "9" * 3_000 + " -" + "1 " * 3_000,
             *(f"the password=ab12cd34ef56{k}aa token = \"9f8e7d6c5b4a{k}b1c2d3\"" for k in range(9)),
             "License version 4.0.12345678, page 12345678"]
    found = pii.find_personal_data(_documents(spark, texts, spans="an older column", start=1))
    for row in found.collect():
        text = texts[row.doc_id] or ""
        expected = [(kind, m.start(), m.end()) for kind, p in PLAIN_PATTERNS.items()
                    for m in re.finditer(p, text) if _valid(kind, m[0])]
        assert [tuple(s) for s in row.spans if s.kind != "secret"] == expected
        secrets = [text[s.start:s.end] for s in row.spans if s.kind == "secret"]
        assert len(secrets) == (2 if "password=" in text else 0), secrets
    masked = {r.doc_id: r.text for r in pii.redact(found).collect()}
    assert masked[8] == "mail <email><email> or <phone>."
    assert masked[0] is None and masked[5] == texts[5]
    assert pii.find_personal_data(_documents(spark, texts).limit(0)).count() == 0


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(k, "a" if k < 20 else "b" if k < 60 else None,
             f"menu\nown {k}\n\n  menu  \nend" if k % 2 else f"own {k}") for k in range(80)]
    rows += [(80, "a", None), (81, "a", ""), (82, "c", "menu")]
    df = spark.createDataFrame(rows, "page long, site string, text string")
    got = {r.page: r for r in lines.drop_boilerplate(df, F.col("site"), dropped="gone").collect()}
    assert len(got) == len(rows)
    assert got[1].text == "own 1\n" and got[1].gone == 3
    assert got[61].text == rows[61][2] and got[82].text == "menu" and got[80].text is None
    assert lines.drop_boilerplate(df.limit(0), F.col("site")).count() == 0


def test_lines_of_a_page(spark):
    html = "<!DOCTYPE html><p>One\n two<b>!</b><br>A &amp;lt; B</P><script>var x='<p>';</script><li>Last"
    df = spark.createDataFrame([(html, "HTTPS://u@Www.Example.org:80/a")], "html string, url string")
    row = df.select(lines.html_lines(F.col("html")), lines.host(F.col("url"))).first()
    assert tuple(row) == ("One  two!\nA &lt; B\nLast", "www.example.org")


def test_a_lexicon_catches_misspellings_and_discounts_quotation():
    lexicon = toxicity.Lexicon({"nasty", "vermin"}, {"foul"}, frozenset({"tasty"}))
    for word, term in (("nasty", "nasty"), ("naasty", "nasty"), ("n4sty", "nasty"), ("vermi", "vermin"),
                       ("foulest", "foul"), ("tasty", None), ("nest", None), ("verin", "vermin")):
        assert lexicon.match(word) == term, word
    plain, quoted, reported = (toxicity.features(t, {}, lexicon)[0] for t in (
        "you are nasty vermin to me", "it was “nasty vermin” to me", "she said “nasty vermin” to me"))
    assert plain > quoted > reported > 0


def test_toxicity_on_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    got = toxicity.document_toxicity(spark, sf_mid).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in got)
    assert right / len(got) > 0.9
    empty = _documents(spark, [None, ""])
    scored = toxicity.with_toxicity(empty, toxicity.Model()).collect()
    assert all(0 <= r.toxicity < 0.5 for r in scored)


def test_digests_are_of_the_texts(spark, sf_small):
    row = bytebpe.token_ids_round_trip(spark, sf_small).join(
        spark.read.parquet(os.path.join(sf_small, "documents.parquet")), "doc_id").first()
    assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
