"""Token ids of whole texts, with words that recur encoded once.

A byte-pair tokenizer never merges across the borders that its pre-tokenizer
sets, and single blanks and line ends between words are always such borders.
So a text's ids are those of its words put together, and words that were seen
before come from a table.  The table belongs to the worker process and outlives
its tasks.  It keeps a word from its second time on, as most words of large
corpora never come back.  When it is full, words go that were not used since it was
full before.  Texts, words and the table are Arrow columns, so only words that the
table lacks become Python strings.  Special tokens such as ``<|endoftext|>`` split a text
before all else, so what stands between them is cut into words on its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words in a worker's table, about.
REMEMBERED = 200_000
#: Marks for words that were met, found by hash.
MET = 1 << 23
#: Characters that are encoded in one go, and new words that are encoded as one text.
BATCH_CHARS, JOINED_WORDS = 2_000_000, 1000

#: Marks a word that no blank precedes.
_BARE = "\x01"
#: Where runs of white space are longer, or other than blanks and line feeds, only lone blanks are safe borders.
_UNPLAIN = ["  ", "\n\n", " \n ", *(chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n")]
_LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")


def cut_words(text: str) -> list[str]:
    """Cut a text at borders that its tokenizer sets too.

    A word stands for itself with a blank before it, after the mark for itself
    alone, and a line feed for a line feed.
    """
    if _BARE in text:
        return [_BARE + text]
    if text.endswith((" \n", "\n ")) or any(x in text for x in _UNPLAIN):
        return _LONE_BLANK.split(_BARE + text)
    return (_BARE + text.replace("\n", " \n " + _BARE)).split(" ")


def spelled(word: str) -> str:
    """The stretch of text that a word of ``cut_words`` stands for."""
    return word[1:] if word[:1] == _BARE else word if word == "\n" else " " + word


class Encoder:
    """Encodes texts with a tokenizer file; ids come as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = sorted(special, key=len, reverse=True)
        self.borders = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        #: What texts hold that cannot be cut at every blank and line feed.
        self.odd = "|".join([*map(re.escape, [_BARE, *_UNPLAIN, *self.special]), r" \n\z", r"\n \z"])
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edge[[i for t, i in vocabulary.items() if (t.endswith(self.suffix) if self.suffix else t[:1] == "Ġ")]] = True
        #: Marks that the tokenizer takes apart from the letters before them.
        cut = self.tokenizer.pre_tokenizer
        self.marks = "".join(m for m in ",." if cut and cut.pre_tokenize_str(f"a{m}")[-1][0] == m)
        # Letters beyond Latin-1 may end in a combining sign once the tokenizer has normalised them.
        self.marked = rf"([A-Za-zÀ-ÖØ-öø-ÿ])([{self.marks}])([ \n]|\z)"
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.used = np.zeros(0, bool)
        self.met = np.zeros(MET, bool)

    def _cut(self, text: str) -> list[str]:
        """The text's words, with special tokens as words of their own."""
        if not any(t in text for t in self.special):
            return cut_words(text)
        words = []
        for k, stretch in enumerate(self.borders.split(text)):
            if stretch:
                words += [_BARE + stretch] if k % 2 else cut_words(stretch)
        return words

    def _ends(self, ids: np.ndarray) -> np.ndarray:
        """Where words end, as far as the ids show it: before a token with a blank or after one that ends a word."""
        edges = np.flatnonzero(self.edge[ids])
        return edges + 1 if self.suffix else np.append(edges[1:], len(ids))

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word; those after a blank are encoded as one text and told apart by their borders in it."""
        out, rest = {}, []
        # Words of letters alone have one border each, which their ids show.
        words = sorted(words, key=str.isalpha)
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at : at + JOINED_WORDS]
            joined = [w for w in part if w[:1] != _BARE]
            if " ".join(joined).split() != joined:
                joined = [w for w in joined if w.split() == [w]]
            if len(joined) < len(part):
                rest += set(part).difference(joined)
            text, letters = "".join([" " + w for w in joined]), all(map(str.isalpha, joined))
            # Places in the text are left out where they are not needed.
            found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0] if letters else None
            ids = np.array(found.ids, "<u4") if letters else None
            ends = self._ends(ids) if letters else ()
            if len(ends) != len(joined) or not letters:
                found = self.tokenizer.encode(text, add_special_tokens=False)
                ids = np.array(found.ids, "<u4")
                places = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)) + 1)
                ends = np.searchsorted(np.array([a for a, _ in found.offsets]), places)
            cuts, data = [0, *(4 * ends).tolist()], ids.tobytes()
            out.update(zip(joined, [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], strict=True))
        found = self.tokenizer.encode_batch_fast(list(map(spelled, rest)), add_special_tokens=False)
        out.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, found, strict=True))
        return out

    def _cut_all(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """All texts' words in a row, how many each text has, and the texts' order there: plain ones come first."""
        odd = pc.match_substring_regex(texts, self.odd).to_numpy(zero_copy_only=False)
        plain = pc.binary_join_element_wise(pa.scalar(_BARE, texts.type), texts.filter(pa.array(~odd)), pa.scalar("", texts.type))
        if self.marks:
            # A comma or stop after a letter is cut off, so that the word itself is encoded once.
            plain = pc.replace_substring_regex(plain, self.marked, rf"\1 {_BARE}\2\3")
        plain = pc.split_pattern(pc.replace_substring(plain, "\n", f" \n {_BARE}"), " ")
        rest = [self._cut(text) for text in texts.filter(pa.array(odd)).to_pylist()]
        words = pa.concat_arrays([plain.flatten(), pa.array([w for cut in rest for w in cut], texts.type)])
        sizes = np.concatenate([pc.list_value_length(plain).to_numpy(), np.fromiter(map(len, rest), np.int64, len(rest))])
        return words, sizes, np.argsort(odd, kind="stable")

    def _look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """A list of ids, and where in it those of each of the distinct words are."""
        found = pc.index_in(words, value_set=self.words)
        missing = found.is_null().to_numpy(zero_copy_only=False)
        at = found.fill_null(0).to_numpy().astype(np.int64)
        self.used[at[~missing]] = True
        at[missing] = len(self.words) + np.arange(missing.sum())
        new = words.filter(pa.array(missing))
        names = new.to_numpy(zero_copy_only=False).tolist()
        new_ids = pa.array(list(map(self._encode(names).__getitem__, names)), pa.large_binary())
        ids = pa.concat_arrays([self.ids, new_ids])
        # Words are kept from the second time that they are met.
        marks = np.fromiter(map(hash, names), np.int64, len(names)) % len(self.met)
        again = pa.array(self.met[marks])
        self.met[marks] = True
        self._keep(new.filter(again), new_ids.filter(again))
        return ids, at

    def _keep(self, words: pa.Array, ids: pa.Array) -> None:
        """Put words into the table; when it is full, those go that were not used since it was full before."""
        if len(self.words) + len(words) > REMEMBERED:
            used = pa.array(self.used)
            self.words, self.ids = self.words.filter(used), self.ids.filter(used)
            self.used, self.met[:] = np.zeros(len(self.words), bool), False
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays([self.ids, ids])
        self.used = np.append(self.used, np.ones(len(words), bool))

    @property
    def known(self) -> list[str]:
        """The words in the table."""
        return self.words.to_pylist()

    def _encode_some(self, texts: list[str]) -> Iterator[bytes]:
        words, sizes, order = self._cut_all(pa.array(texts, pa.large_string()))
        coded = words.dictionary_encode()
        ids, at = self._look_up(coded.dictionary)
        # The words' ids are put in a row, so each text's are one stretch of them.
        _, places, data = ids.take(pa.array(at[coded.indices.to_numpy()])).buffers()
        borders = np.frombuffer(places, np.int64)[np.concatenate(([0], np.cumsum(sizes)))]
        stretch = np.empty(len(order), np.int64)
        stretch[order] = np.arange(len(order))
        for k in stretch.tolist():
            yield data[borders[k] : borders[k + 1]].to_pybytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text; a NULL text is an empty one."""
        return list(self.encode_each(texts))

    def encode_each(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of every text in turn, of which only some are held at once."""
        some, chars = [], 0
        for text in texts:
            if some and chars + len(text or "") > BATCH_CHARS:
                yield from self._encode_some(some)
                some, chars = [], 0
            some.append(text or "")
            chars += len(text or "")
        yield from self._encode_some(some)


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


def encode_column(path: str, texts: pa.Array) -> Iterator[bytes]:
    """Ids of an Arrow column of texts, in turn."""
    return encoder(path).encode_each(text.as_py() for text in texts)
