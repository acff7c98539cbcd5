"""Encode texts into the ids of a SentencePiece model and decode them again."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from drivefit.llm.batches import small_text_batches

SPACE = "▁"


class _Codes(dict):
    """The 32-bit id of each piece; other characters are added as the ids of their bytes."""

    def __init__(self, ids: dict[str, int], byte_ids: list[int]):
        super().__init__({piece: np.int32(k).tobytes() for piece, k in ids.items()})
        self.byte_ids = byte_ids

    def __missing__(self, character: str) -> bytes:
        code = self[character] = np.array([self.byte_ids[b] for b in character.encode()], np.int32).tobytes()
        return code


class PieceModel:
    """Pieces, scores and byte ids of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surfaces: list[bytes] = []
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            plain = not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))
            if plain:
                self.ids[piece], self.scores[piece] = k, model.get_score(k)
            self.surfaces.append(piece.replace(SPACE, " ").encode() if plain else b"")
        for value, k in enumerate(self.byte_ids):
            self.surfaces[k] = bytes([value])
        self.codes = _Codes(self.ids, self.byte_ids)
        self.longest = max(map(len, self.ids))
        # Every ending of a piece, and whether it is a piece itself.
        self.endings = {piece[k:]: False for piece in self.ids for k in range(len(piece))} | dict.fromkeys(self.ids, True)
        self.halves = {piece: self._halves(piece) for piece in self.ids if len(piece) > 1}
        self.stretches = re.compile(self._stretches())

    def _stretches(self) -> str:
        """Pattern of the stretches of a text whose ends no piece crosses."""
        bodies = [body for piece in self.ids if len(body := piece.lstrip(SPACE)) > 1]
        if any(SPACE in body for body in bodies):
            return "(?s:.+)"
        inner = set("".join(bodies))
        alone = "".join(c for c in "\n\t\r" if c not in inner)
        split_letters = all(body.isalpha() or not any(map(str.isalpha, body)) for body in bodies)
        # Regular expressions take signs such as ² for letters; where pieces join them to others, they go with the rest.
        signs = "".join(c for c in sorted(inner) if c.isalnum() and not c.isalpha() and not c.isdecimal())
        rest = rf"[^\W\d_{signs}]+|(?:[^\w{SPACE}{alone}]+|[\d_{signs}]+)+" if split_letters else rf"[^{SPACE}{alone}]+"
        return (f"[{alone}]|" if alone else "") + f"{SPACE}*(?:{rest})|{SPACE}+"

    def _halves(self, piece: str) -> tuple[str, str]:
        """The two parts that merging joins last to form a piece: the best-scored neighbours join first, leftmost on ties."""
        parts = list(piece)
        while len(parts) > 2:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                break
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[-1]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        Merges run from the best score to the worst.  Going back in time, the
        piece formed last falls into its halves; at no moment may the parts
        that then meet have a better score than the merge that came next.
        """
        scores, halves = self.scores, self.halves
        worst = -math.inf
        while True:
            if scores.get(left + right, -math.inf) > worst:
                return False
            of_left = scores.get(left, 0.0) if len(left) > 1 else math.inf
            of_right = scores.get(right, 0.0) if len(right) > 1 else math.inf
            if of_left == of_right == math.inf:
                return True
            if of_left < of_right:
                left, worst = halves[left][1], of_left
            else:  # on a tie the left one was formed first
                right, worst = halves[right][0], math.nextafter(of_right, -math.inf)

    def coded(self, pieces: Iterable[str]) -> bytes:
        """The ids of the pieces as 32-bit numbers; a character that is no piece becomes its bytes."""
        return b"".join(map(self.codes.__getitem__, pieces))


class StreamingEncoder:
    """Viterbi search over a text that arrives in parts, in memory bounded by the longest piece.

    For every position the search keeps the last piece of the best path that
    ends there.  In a byte-pair model that piece is the only one which merging
    leaves side by side with the piece before it, so the paths give exactly
    the ids that merging the whole text would give.  Later pieces can start
    only within the last `longest` positions.  As soon as the paths of all
    those positions run through one boundary, everything before it is final:
    its pieces are returned and its positions forgotten.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.beside: dict[str, dict[str, bool]] = defaultdict(dict)
        self._restart()

    def _restart(self) -> None:
        self.text = ""
        self.last = [""]  # last[k]: the piece that ends at position k of `text`
        self.after = [self.model.endings]  # after[k]: which pieces may follow it, as far as known

    def _fits(self, before: str, piece: str) -> bool:
        fits = self.beside[before][piece] = self.model.stay_apart(before, piece)
        return fits

    def feed(self, text: str) -> list[str]:
        """Search on through `text`; returns the pieces that are now final."""
        pieces: list[str] = []
        window = 4 * self.model.longest
        for start in range(0, len(text), window):
            self._search(text[start:start + window])
            if len(self.text) > window:
                pieces += self._commit()
        return pieces

    def finish(self) -> list[str]:
        """The pieces of the rest; the encoder is then ready for another text."""
        pieces = self._path(len(self.text))
        self._restart()
        return pieces

    def _search(self, text: str) -> None:
        done = len(self.text)
        self.text = whole = self.text + text
        last, after, ending = self.last, self.after, self.model.endings.get
        for end in range(done + 1, len(whole) + 1):
            start = end - 1
            piece = whole[start:end]
            is_piece = ending(piece)
            while is_piece is not None:
                if is_piece:
                    fits = after[start].get(piece)
                    if fits or fits is None and self._fits(last[start], piece):
                        break
                start -= 1
                piece = whole[start:end] if start >= 0 else ""
                is_piece = ending(piece)
            else:  # a character that the model lacks, encoded as bytes
                piece = whole[end - 1]
            last.append(piece)
            after.append(self.beside[piece])

    def _commit(self) -> list[str]:
        end = len(self.text)
        alive = set(range(max(0, end - self.model.longest + 1), end + 1))
        while len(alive) > 1:
            latest = max(alive)
            alive.remove(latest)
            alive.add(latest - len(self.last[latest]))
        boundary = alive.pop()
        pieces = self._path(boundary)
        if boundary:
            # The piece before the boundary stays known: what follows must fit beside it.
            self.text, self.last, self.after = self.text[boundary:], self.last[boundary:], self.after[boundary:]
        return pieces

    def _path(self, end: int) -> list[str]:
        pieces = []
        while end > 0:
            pieces.append(self.last[end])
            end -= len(pieces[-1])
        pieces.reverse()
        return pieces


class _Remembered(dict):
    """Ids (as bytes) of the short strings met so far."""

    def __init__(self, ids_of: Callable[[str], bytes], most: int):
        super().__init__()
        self.ids_of, self.most = ids_of, most

    def __missing__(self, text: str) -> bytes:
        ids = self.ids_of(text)
        if len(text) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[text] = ids
        return ids


def text_encoder(model: PieceModel, most_remembered: int = 400_000) -> Callable[[str | None], np.ndarray | None]:
    """A function that gives the ids of a text, and None for None.

    It remembers the words it has met, so one encoder should serve many texts.
    """
    encoder = StreamingEncoder(model)
    stretches = _Remembered(lambda x: model.coded(encoder.feed(x) + encoder.finish()), most_remembered)
    marked = lambda x: b"".join(map(stretches.__getitem__, model.stretches.findall(x)))
    words = _Remembered(lambda x: marked(SPACE + x), most_remembered)

    def encoded(text: str | None) -> np.ndarray | None:
        if text is None:
            return None
        if not text:
            return np.empty(0, np.int32)
        if "  " in text or text[0] == " " or SPACE in text:
            return np.frombuffer(marked(SPACE + text.replace(" ", SPACE)), np.int32)
        # No piece crosses the end of a word before a single space.
        return np.frombuffer(b"".join(map(words.__getitem__, text.split(" "))), np.int32)

    return encoded


def decode_ids(model: PieceModel, ids: Iterable[int] | None) -> str | None:
    """The text that the ids stand for; ids of control pieces add nothing."""
    if ids is None:
        return None
    return b"".join(map(model.surfaces.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(text: str, model_path: str | None = None) -> Column:
    """Array of piece ids of a text column.

    The text is taken whole, however long.  A null text gives null, an empty
    one an empty array.  The model file, by default `piece_bpe_32k.model` in
    the folder `TOKENIZER_DIR`, is read once here and travels with the job.
    """
    small_text_batches()
    model = PieceModel(_model_path(model_path))

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoded = text_encoder(model)
        for texts in batches:
            yield pd.Series([encoded(text) for text in texts], dtype=object)

    return ids(F.col(text))


def decode(ids: str, model_path: str | None = None) -> Column:
    """The text of an array of piece ids; null for null.

    Gives back what `encode` was given, but for the character U+2581, which
    the model uses for spaces.
    """
    small_text_batches()
    model = PieceModel(_model_path(model_path))

    @F.pandas_udf("string")
    def text(arrays: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(model, None if a is None else a.tolist()) for a in arrays], dtype=object)

    return text(F.col(ids))
