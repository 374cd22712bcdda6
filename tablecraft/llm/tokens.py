"""Exact token ids of many texts, with a memory of words seen before."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words remembered by a worker at most, about 200 MB.
REMEMBERED = 800_000
# Characters whose words are looked up together.
AT_ONCE = 4_000_000
# A full stop or comma after one of these letters begins a token of its own.
STOP = r"([A-Za-zß-öø-ÿ])([.,])"
LETTERS = "^[A-Za-zß-öø-ÿ]+$"


class WordEncoder:
    """Token ids as little-endian unsigned 32-bit bytes.

    For tokenizers that drop white space and never merge across it, nor from a letter to a
    full stop or comma: the ids of a text are then those of its words and stops one after another.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # tokens that end a word
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _learn(self, words: list[str]) -> None:
        """Encode new words together, those of letters alone without asking for places."""
        simple = pc.match_substring_regex(pa.array(words, pa.string()), LETTERS).to_pylist()
        letters = list(compress(words, simple))
        if letters:
            found = self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0]
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(letters):
                self._remember(letters, ids, ends)
            else:  # the vocabulary doesn't mark the ends of words
                simple = [False] * len(words)
        others = [w for w, is_simple in zip(words, simple) if not is_simple]
        plain = [w for w in others if "<|" not in w]
        found = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
        places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        self._remember(plain, np.array(found.ids, "<u4"), np.searchsorted(places, np.cumsum([len(w) + 1 for w in plain])))
        for word in others:
            if "<|" in word:  # may hold special tokens
                self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self.known[word] = data[start:end]
            start = end

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each of the different ``words``."""
        found = list(map(self.known.get, words))
        fresh = [w for w, ids in zip(words, found) if ids is None]
        if not fresh:
            return found
        again = {w: self.older[w] for w in fresh if w in self.older}
        self.known.update(again)
        self._learn([w for w in fresh if w not in again])
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Words that have not come up for long are forgotten."""
        apart = pc.replace_substring_regex(pa.array(texts, pa.large_string()), STOP, r"\1 \2")
        split = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        parts = self._look_up(coded.dictionary.to_pylist())
        table = np.frombuffer(b"".join(parts), "<u4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        word = coded.indices.to_numpy()
        lengths = sizes[word]
        ends = np.cumsum(lengths)
        # where in the table each word's ids begin, less where they go
        shift = (np.cumsum(sizes) - sizes)[word] - ends + lengths
        ids = table[np.repeat(shift, lengths) + np.arange(lengths.sum())]
        cuts = np.append(0, ends)[split.offsets.to_numpy()].tolist()
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        return [ids[start:end].tobytes() for start, end in zip(cuts, cuts[1:])]

    def forget(self) -> None:
        """Give the memory of all words back to the system."""
        self.known, self.older = {}, {}
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process."""
    return WordEncoder(definition)


def in_groups(texts: Iterable[str], size: int = AT_ONCE) -> Iterator[list[str]]:
    """Consecutive texts of about ``size`` characters together."""
    group, chars = [], 0
    for text in texts:
        group.append(text)
        chars += len(text)
        if chars >= size:
            yield group
            group, chars = [], 0
    if group:
        yield group
