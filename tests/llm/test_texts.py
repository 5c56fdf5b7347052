"""Tokens, pseudonyms and chat formatting on made-up texts, conversations and personal data."""

import random
from collections import defaultdict
from hashlib import sha256

import tiktoken
from pyspark.sql import functions as F

from vaultspark.llm.byte_pairs import decoded, default_ranks, encoded, token_digests
from vaultspark.llm.chat_format import conversation_digests, formatted_turns, marked_turns
from vaultspark.llm.pseudonyms import luhn_digit, permuted, pseudonymised, with_pseudonyms

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts() -> list:
    rng = random.Random(4)
    signs = "aaabcde'stvm 019 \n\t\x1c\x1f\x85\xa0 éß漢😀<|endoftext|>."
    return [None, "", " ", "a" * 5000, "<|endoftext|>", "it's we'll  \n\n x ", *("".join(rng.choices(signs, k=rng.randint(1, 300))) for _ in range(300))]


def test_tokens_equal_the_public_library_and_decode_to_the_text(spark):
    ranks, texts = default_ranks(), odd_texts()
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("DECODED", F.lit(1)).repartition(3)
    rows = decoded(encoded(df, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.token_ids == public.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    digest = token_digests(df, ranks).where("doc_id = 5").first()
    ids = public.encode_ordinary(texts[5])
    assert digest[1:] == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(texts[5].encode()).hexdigest())
    assert token_digests(df.limit(0), ranks).count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permuted(i, size, b"k", "x") for i in range(size)) == list(range(size))


def test_all_spellings_of_a_phone_number_share_a_pseudonym():
    # Made-up numbers for the test.
    for spellings in (("+15175550938", "+1 517 555 0938", "+1-517-555-0938", "(517) 555-0938", "517.555.0938"), ("+4930123456", "+49 30 123 456")):
        found = {"".join(filter(str.isdigit, pseudonymised(text, b"k")[0]))[-8:] for text in spellings}
        assert len(found) == 1 and not found & {text[-8:] for text in spellings}
        assert pseudonymised(spellings[0], b"k")[0][:2] == spellings[0][:2]


def test_pseudonyms_keep_formats_and_links(spark):
    """All personal data here is made up for the test."""
    card = "401288888888188"
    card += luhn_digit(card)
    text = f"é write to Ann.Lee42@mail.example.com or +1 (517) 555-0938, {card} at 10.0.0.255, born 1984-02-29, 078-05-1120 GB82 WEST 1234 5698 7654 32."
    new, spans = pseudonymised(text, b"k")
    assert [s[0] for s in spans] == ["email", "phone", "card", "ip", "date", "ssn", "iban"]
    values = [text[a:b] for _, a, b in spans]
    assert not any(v in new for v in values)
    again, found = pseudonymised(new, b"k")
    assert [s[0] for s in found] == [s[0] for s in spans] and again != new
    spaced = " ".join(card[i:i + 4] for i in range(0, 16, 4))
    assert pseudonymised(spaced, b"k")[0].replace(" ", "") == pseudonymised(card, b"k")[0]
    clean = "Version 1.2.3.400 of 2023-02-30, part 4012888888881882, 12 of 300. a@b"
    assert pseudonymised(clean, b"k") == (clean, [])
    rows = [(1, text), (2, None), (3, ""), (4, "x" * 200_000 + " " + "7" * 100_000), (1, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("replaced", F.lit(0))
    out = with_pseudonyms(df, b"k").collect()
    assert [(r.doc_id, r.n_replaced) for r in out] == [(1, 7), (2, 0), (3, 0), (4, 0), (1, 7)]
    assert out[0].text == new and out[1].text is None and out[3].text == rows[3][1]
    assert with_pseudonyms(df.limit(0), b"k").count() == 0


def test_values_next_to_other_digits_and_capitals_are_found():
    """Made-up cards and accounts, mostly the well-known examples of their formats."""
    cards = ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111", "3782 822463 10005", "5500 0000 0000 0004"]
    ibans = ["BE68539007547034", "BE68 5390 0754 7034", "AT611904300234573201", "ES9121000418450200051332", "NO9386011117947"]
    around = [("", " 12/27"), ("", " 123"), ("", " 1234"), ("27 ", ""), ("123 ", " 12/27"), ("", " 5"), ("no. 1 ", " 99 1")]
    words = [("", " BIC"), ("", " KREDBEBB"), ("", " SWIFT CODE"), ("AB12 CODE ", ""), ("", " 1234")]
    for values, places in ((cards, around), (ibans, words)):
        for value in values:
            for before, after in places:
                text = f"{before}{value}{after}"
                new, spans = pseudonymised(text, b"k")
                assert value not in new and any(a <= len(before) and b >= len(before) + len(value) for _, a, b in spans), text
    assert pseudonymised("4111 1111 1111 1111 12/27", b"k")[0] == pseudonymised("4111 1111 1111 1111", b"k")[0] + " 12/27"
    clean = "4111 1111 1111 1112 12/27, 4111111111111112 123, years 1990 1991 1992 1993 1994 1995 1996, goals 41 12 45 62 33 51 47 60 38 52 44 39 57, BE68539007547035 BIC"
    assert pseudonymised(clean, b"k") == (clean, [])


def test_dates_with_the_month_first_are_replaced_in_their_order():
    """Made-up dates of birth."""
    (new, spans), (iso, _) = (pseudonymised(t, b"k") for t in ("12/25/1990", "1990-12-25"))
    year, month, day = iso.split("-")
    assert spans == [("date", 0, 10)] and new == f"{month}/{day}/{year}"
    assert pseudonymised("25/12/1990", b"k")[0] == f"{day}/{month}/{year}"
    assert pseudonymised("13/25/1990 02/30/1990", b"k")[1] == []


def test_chat_digests_equal_the_turns(spark):
    """Made-up turns, with control strings of several chat formats in their texts."""
    rng = random.Random(1)
    tricky = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\nhi", "\\~ \\\\ \\n <\\|", "", None, "a", "b", "plain é 😀\nlines\n", "<", "<|"]
    rows = [(c, t, rng.choice(["user", "assistant", None, "tool\nx"]), rng.choice(tricky)) for c in range(40) for t in range(rng.randint(1, 30))]
    rows += [(7, 3, "assistant", "tie"), (None, 1, "assistant", "no id"), (0, None, "user", "no turn")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("stable", F.lit("x")).repartition(5)
    by = defaultdict(list)
    for c, t, role, text in rows:
        by[c].append((-1 if t is None else t, role or "", text or ""))
    found = conversation_digests(df).collect()
    assert len(found) == len(by) and all(r.stable for r in found)
    for r in found:
        turns = sorted(by[r.conv_id])
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256, r.formatted_chars) == (
            len(turns), sha256("".join(f"{a}\n{b}\n" for _, a, b in turns).encode()).hexdigest(), len(learned),
            sha256(learned.encode()).hexdigest(), len(marked_turns([t[1:] for t in turns])))
    assert conversation_digests(df.limit(0)).count() == 0


def test_rewritten_history_is_found(spark):
    def forgetful(turns):
        return "".join(f"[{role}]{text if i == len(turns) - 1 else '...'}" for i, (role, text) in enumerate(turns))

    df = spark.createDataFrame([(1, 0, "user", "hello"), (1, 1, "assistant", "hi")], "conv_id long, turn long, role string, text string")
    assert [r.stable for r in formatted_turns(df, forgetful).collect()] == [True, False]


def test_templates_see_the_whole_conversation(spark):
    """Made-up turns, more than any short window holds."""
    turns = [("system", "be kind"), *((("user", "assistant")[i % 2], f"text {i}") for i in range(20))]

    def numbered(turns):
        assert turns[0][0] == "system"
        return "".join(f"{i}[{role}]{text}\n" for i, (role, text) in enumerate(turns))

    def summed_up(turns):
        return f"{'long' if len(turns) > 15 else 'short'}\n" + numbered(turns)

    df = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    rows = formatted_turns(df, numbered).collect()
    assert "".join(r.segment for r in rows) == numbered(turns) and all(r.stable for r in rows)
    assert [r.segment[r.loss_start:r.loss_end] for r in rows if r.loss_start is not None] == [t for role, t in turns if role == "assistant"]
    assert [i for i, r in enumerate(formatted_turns(df, summed_up).collect()) if not r.stable] == [15]
    assert "".join(r.segment for r in formatted_turns(df).collect()) == marked_turns(turns)
