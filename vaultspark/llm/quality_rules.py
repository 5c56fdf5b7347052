"""Line-first cleaning: drop failing lines, then reject documents that lose too much."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultspark.llm.tables import map_texts, read
from vaultspark.llm.words import IS_SPACE, Words, mixed, slices, words_of

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MARK = re.compile(r"[#*$%&<>!?=~^{}\\]")
SEPARATOR = re.compile(r"(?:^|\s)[|•·»›>/](?=\s|$)")
SENTENCE_END = re.compile(r"[.!?…:;。！？][\"'”’»)\]]*$")
# Phrases of legal notices, consent banners and page furniture.
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|accept (?:all )?cookies|uses cookies|enable javascript|"
    r"click here|share (?:this|on)|subscribe to our|sign up for|skip to content|back to top|powered by", re.IGNORECASE)

# A document is rejected when failing lines hold more than this share of its words' characters.
MOST_LOST = 0.4

NEW_COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, lost_chars long, kept boolean, clean_text string")


def line_fails(line: str) -> bool:
    """Whether a line looks like noise, navigation or boilerplate rather than prose.

    - punctuation: three or more marks that prose rarely uses, in number over
      half of the words;
    - navigation: three or more stand-alone separators, over a tenth of the
      words; or up to three words without the end of a sentence;
    - boilerplate: a known phrase in a line of up to 25 words.
    """
    n_words = len(line.split())
    marks = len(MARK.findall(line))
    if marks >= 3 and 2 * marks > n_words:
        return True
    if "|" in line or "•" in line or "»" in line or "›" in line or " > " in line or " / " in line or "·" in line:
        separators = len(SEPARATOR.findall(line))
        if separators >= 3 and 10 * separators > n_words:
            return True
    if n_words <= 3 and not SENTENCE_END.search(line.rstrip()):
        return True
    return n_words <= 25 and BOILERPLATE.search(line) is not None


def _lines(text: str) -> tuple[int, int, str]:
    """Repeated lines, characters in words of failing lines, and the text without failing lines."""
    seen: set[str] = set()
    repeated = lost = 0
    kept = []
    for line in text.split("\n"):
        if line.strip(SPACES):
            repeated += line in seen
            seen.add(line)
            if line_fails(line):
                lost += sum(map(len, line.split()))
                continue
        kept.append(line)
    return repeated, lost, "\n".join(kept) if lost else text


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def repeated_words(words: Words, size: int = 5) -> np.ndarray:
    """Per text, the words inside runs of ``size`` words that the text holds twice or more."""
    first, hashes = words.windows(size)
    owner = np.searchsorted(words.bounds, first, side="right") - 1
    _, which, counts = np.unique(hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    starts = first[counts[which] > 1]
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return _sums(np.cumsum(change[:-1]) > 0, words.bounds)


def _measure(carried: list[int], names: list[str]):
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = batch.column("text")
                words = words_of(texts)
                n_words, repeats = words.counts, repeated_words(words)
                chars = _sums(~IS_SPACE[words.data] & ((words.data & 0xC0) != 0x80), words.texts)
                repeated, lost, clean = zip(*(_lines(t or "") for t in texts.to_pylist()), strict=True)
                failed = (n_words < 10) | (100 * repeats > 20 * n_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in carried]
                    + [pa.array(x, pa.int64()) for x in (n_words, chars, _sums(symbol[words.data], words.texts), repeated, repeats)]
                    + [pa.array(failed), pa.array(lost, pa.int64()), pa.array(~failed & (np.array(lost) <= MOST_LOST * chars)),
                       pa.array(clean, pa.string())],
                    names=names)
    return run


def with_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with measures of their ``text``, a verdict and the cleaned text.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under ten words, or over a fifth of them in repeated runs of
    five), lost_chars (in words of failing lines), kept and clean_text.  Input
    columns with these names are replaced.  A null or empty text has no words,
    so it is rejected; repeated rows are judged alike.
    """
    new = StructType.fromDDL(NEW_COLUMNS)
    taken = {name.lower() for name in new.names}
    kept = [i for i, f in enumerate(docs.schema.fields) if f.name.lower() not in taken]
    schema = StructType([docs.schema.fields[i] for i in kept] + new.fields)
    return map_texts(docs, _measure(kept, schema.names), schema)


def clean_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, in their own columns, without their failing lines.

    A null or empty text is rejected, and a repeated row is judged like the
    first.  Only text and n_chars change, whatever the other columns are called.
    """
    own = {c: c if c == "text" else f"column {i}" for i, c in enumerate(docs.columns)}
    passed = with_quality(docs.toDF(*own.values())).where("kept")
    text = F.col("clean_text")
    fresh = {"text": text, "n_chars": F.length(text).cast("long")}
    return passed.select(*(fresh.get(c, F.col(hidden)).alias(c) for c, hidden in own.items()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    return with_quality(read(spark, folder, "documents").select("doc_id", "text")).drop("text", "clean_text", "lost_chars")
