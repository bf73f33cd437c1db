"""Tokenizing each distinct piece of text once: texts are cut at single spaces, where no word continues."""

from __future__ import annotations

import codecs
import functools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

_CUTS = regex.compile(r"(?<=\S) (?=\S)")
#: Pieces tokenized as one text: a call costs about as much as a few words.
_JOINED = 50
#: A space and words of Latin letters with line breaks between them; each may end in a comma or full stop.
_WORDS = "^ L+[,.]?(\nL+[,.]?)*$".replace("L", "[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]")


class PieceCache:
    """Token ids of texts whose tokenizer never joins a single space to what stands before it.

    ``encode`` gets the ids of a list of pieces, as one array and the starts of each piece's ids with a last end.
    Once more than ``kept`` pieces are remembered, those that no later batch held are forgotten: most pieces are rare.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kept: int = 600_000):
        self.encode_pieces, self.kept = encode, kept
        self.pieces, self.used = pa.array([], pa.large_string()), np.empty(0, dtype=bool)
        self.starts, self.ids = np.zeros(1, dtype=np.int64), np.empty(0, dtype=np.int32)

    def _forget(self) -> None:
        used = np.flatnonzero(self.used)
        self.pieces, self.used = self.pieces.take(pa.array(used)), np.zeros(len(used), dtype=bool)
        self.ids, sizes = gathered(self.ids, self.starts, used)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        if len(self.pieces) > self.kept:
            self._forget()
        words, ends = cut(texts)
        coded, firsts = words.dictionary_encode(), ends[:-1]
        # every piece has its space before it, but for the first of a text
        spaced = pc.binary_join_element_wise(pa.scalar("", words.type), coded.dictionary, pa.scalar(" ", words.type))
        places = self._places(pa.concat_arrays([spaced, words.take(pa.array(firsts))]))
        codes = places[coded.indices.to_numpy()]
        codes[firsts] = places[len(coded.dictionary):]
        ids, sizes = gathered(self.ids, self.starts, codes)
        return ids, np.add.reduceat(sizes, firsts) if texts else sizes

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each piece is remembered; new ones are tokenized first."""
        places = pc.index_in(pieces, value_set=self.pieces).fill_null(-1).to_numpy().astype(np.int64)
        self.used[places[places >= 0]] = True
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            new = pieces.take(pa.array(unknown)).dictionary_encode()
            places[unknown] = len(self.pieces) + new.indices.to_numpy()
            ids, starts = self.encode_pieces(listed(new.dictionary))
            self.pieces = pa.concat_arrays([self.pieces, new.dictionary])
            self.used = np.concatenate([self.used, np.zeros(len(new.dictionary), dtype=bool)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + starts[1:]])
            self.ids = np.concatenate([self.ids, ids])
        return places


def listed(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def cut(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in a row, without the spaces between them, and where each text's pieces start, with a last end."""
    column = pa.array(texts, pa.large_string())
    pieces = pc.split_pattern(column, " ")
    wide = np.flatnonzero(pc.match_substring_regex(column, "^ |  | $").to_numpy(zero_copy_only=False))
    if len(wide):  # spaces beside other spaces or at an end are no cuts
        order = np.arange(len(texts))
        order[wide] = len(texts) + np.arange(len(wide))
        pieces = pa.concat_arrays([pieces, pa.array([_CUTS.split(texts[i]) for i in wide], pieces.type)]).take(pa.array(order))
    return pieces.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())]).astype(np.int64)


@functools.cache
def byte_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray]:
    """A byte-level BPE tokenizer and the number of bytes of each id; special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())])


@functools.cache
def letter_tokenizer(path: str) -> tuple[Tokenizer, str]:
    """The same model for words in byte-level form, and the character that each byte is written as.

    Words of Latin letters are never cut before their pairs are merged, so the far slower search for cuts can be left out.
    """
    tokenizer = Tokenizer(byte_tokenizer(path)[0].model)
    tokenizer.pre_tokenizer = WhitespaceSplit()
    others = iter(range(256, 512))  # bytes that are no visible Latin-1 character are written as the next of these
    return tokenizer, "".join(chr(b if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else next(others)) for b in range(256))


def joined(pieces: pa.Array) -> list[str]:
    """Texts of some pieces each, in order."""
    offsets = np.append(np.arange(0, len(pieces), _JOINED), len(pieces))
    return listed(pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), pieces), pa.scalar("", pieces.type)))


def byte_level_ids(path: str, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces in a row, and where each piece's ids start, with a last end.

    Pieces that may follow each other in a text are tokenized together and told apart by their bytes.
    """
    tokenizer, lengths = byte_tokenizer(path)
    letters, written = letter_tokenizer(path)
    column = pa.array(pieces, pa.large_string())
    plain = pc.match_substring_regex(column, _WORDS).to_numpy(zero_copy_only=False)
    others = np.flatnonzero(~plain)
    # these can be joined too: a single space begins each piece, and there is no more space where two meet
    fit = np.array([p[:1] == " " and p[1:] != "" and p[1:] == p[1:].strip() for p in listed(column.take(pa.array(others)))], dtype=bool)
    order = np.concatenate([np.flatnonzero(plain), others[fit], others[~fit]])
    column = column.take(pa.array(order))
    ends = np.cumsum([np.count_nonzero(plain), np.count_nonzero(fit)])
    words = [codecs.charmap_decode(t.encode(), "strict", written)[0] for t in joined(column[:ends[0]])]
    words = [t.replace("\u0120", " \u0120").replace(",", " ,").replace(".", " .").replace("\u010A", " \u010A ") for t in words]
    found = [np.array(e.ids, dtype=np.int32) for e in (
        *letters.encode_batch_fast(words, add_special_tokens=False),
        *tokenizer.encode_batch_fast(joined(column[ends[0]:ends[1]]) + listed(column[ends[1]:]), add_special_tokens=False))]
    ids = np.concatenate([*found, np.empty(0, dtype=np.int32)])
    sizes = pc.binary_length(column).to_numpy()
    starts = np.searchsorted(np.cumsum(lengths[ids]), np.concatenate([[0], np.cumsum(sizes)]), side="right")
    ids, sizes = gathered(ids, starts, np.argsort(order))
    return ids, np.concatenate([[0], np.cumsum(sizes)])


def gathered(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[starts[i]:starts[i + 1]]`` of each chosen i in a row, and their lengths."""
    sizes = starts[chosen + 1] - starts[chosen]
    ends = np.cumsum(sizes)
    places = np.repeat(starts[chosen] - ends + sizes, sizes)
    places += np.arange(len(places))
    return values.take(places), sizes
