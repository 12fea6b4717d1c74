"""Encode text with a SentencePiece BPE model, leaving out merges at random but repeatably.

Merges wait in an agenda, best score first. Each one that comes up is skipped with
the given probability, anew at every place in every text, so a word splits in
ever other ways as a corpus goes on. The draws follow from the seed and the
document's id alone. Every segmentation decodes to the very same text: spaces are
kept one by one, and what the model has no piece for becomes bytes.

Instead of one draw for each merge, the number of merges up to the next skipped
one is drawn. Most words have fewer merges than that and take their usual ids.
"""

import heapq
import math
import random
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paddock.llm.batches import map_columns

SPACE = "▁"
# No piece joins characters across the start of a run of spaces or a line end.
_UNITS = re.compile(r" *[^ \n]+|\n| +")
# More merges than any text has.
NEVER = 1 << 62
# The score of neighbours that no piece joins.
NO_MERGE = math.inf
# Longer parts are segmented anew each time, and so are those with more skipped merges.
KEPT_LENGTH, KEPT_SKIPS = 64, 2


class DropoutEncoder(dict):
    """Ids of texts under one seed.

    Keeps up to `max_units` segmentations with their numbers of merges: of a unit
    of text without skipped merges, and of a part with some by their places.
    This changes no result.
    """

    def __init__(self, model_path: str, dropout: float, seed: int, max_units: int = 250_000):
        super().__init__()
        model = SentencePieceProcessor(model_file=model_path)
        whole = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in whole}
        self.scores = {model.id_to_piece(i): -model.get_score(i) for i in whole}
        self.octets = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.pieces |= {i: bytes([b]) for b, i in enumerate(self.octets)}
        self.joints = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.dropout, self.seed, self.max_units = dropout, seed, max_units
        self.cut_units: set[str] = set()  # kept units of several parts

    def keep(self, key: str | tuple, packed: bytes, merges: int) -> None:
        if len(self) >= self.max_units:
            for old in list(self)[self.max_units // 4 :]:
                del self[old]
            self.cut_units.intersection_update(self)
        self[key] = packed, merges

    def parts(self, unit: str) -> list[str]:
        """The unit, cut wherever no piece has the two characters side by side."""
        joints = self.joints
        cuts = [i for i in range(1, len(unit)) if unit[i - 1 : i + 1] not in joints and unit[i - 1] != " "]
        return [unit[a:b] for a, b in zip([0, *cuts], [*cuts, len(unit)])] if cuts else [unit]

    def segment(self, part: str, gaps: Iterator[int]) -> tuple[bytes, int, int]:
        """Ids of a part, what is left of the last gap, and the number of skipped merges.

        `gaps` has the numbers of merges before each skipped one.
        """
        if SPACE in part:  # a space sign in the text itself stays apart, as "\0" + sign, which no piece has
            parts = [SPACE if c == " " else "\0" + c if c == SPACE else c for c in part]
        else:
            parts = [*part.replace(" ", SPACE)]
        merge = self.merge_short if len(parts) <= KEPT_LENGTH else self.merge_long
        parts, gap, skipped = merge(parts, gaps)
        found, ids = [], self.ids
        for piece in parts:
            if piece in ids:
                found.append(ids[piece])
            else:
                found += [self.octets[b] for b in piece.removeprefix("\0" if len(piece) > 1 else "").encode()]
        return array("H", found).tobytes(), gap, skipped

    def merge_short(self, parts: list[str], gaps: Iterator[int]) -> tuple[list[str], int, int]:
        """`merge_long` for few parts: the agenda is a list with one score for each pair of neighbours."""
        score = self.scores.get
        agenda = [score(left + right, NO_MERGE) for left, right in zip(parts, parts[1:])]
        gap, skipped = next(gaps), 0
        while agenda and (best := min(agenda)) < NO_MERGE:
            i = agenda.index(best)
            if not gap:
                gap, skipped = next(gaps), skipped + 1
                agenda[i] = NO_MERGE
                continue
            gap -= 1
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = score(parts[i] + parts[i + 1], NO_MERGE)
            if i:
                agenda[i - 1] = score(parts[i - 1] + parts[i], NO_MERGE)
        return parts, gap, skipped

    def merge_long(self, parts: list[str], gaps: Iterator[int]) -> tuple[list[str], int, int]:
        """The parts after all merges but the skipped ones, what is left of the last gap, and their number."""
        scores = self.scores
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        agenda = []

        def propose(left: int, right: int) -> None:
            joined = parts[left] + parts[right]
            if joined in scores:
                heapq.heappush(agenda, (scores[joined], left, right, joined))

        for i in range(len(parts) - 1):
            propose(i, i + 1)
        gap, skipped = next(gaps), 0
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != joined:
                continue
            if not gap:
                gap, skipped = next(gaps), skipped + 1
                continue
            gap -= 1
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        return [piece for piece in parts if piece is not None], gap, skipped

    def gaps(self, key: object) -> Iterator[int]:
        """Numbers of merges between skipped ones, drawn for a document's key."""
        if not 0 < self.dropout < 1:
            yield from repeat(0 if self.dropout else NEVER)
        draw, scale = random.Random(f"{self.seed} {key}").random, 1 / math.log1p(-self.dropout)
        while True:
            yield int(math.log(1 - draw()) * scale)

    def vary(self, part: str, gap: int, gaps: Iterator[int]) -> tuple[bytes, int]:
        """Ids of a part whose next skipped merge comes after `gap` others, and what is left of the last gap."""
        skips, key = (), part
        while known := self.get(key):
            packed, merges = known
            if merges <= gap:
                return packed, gap - merges
            skips += (gap,)
            key, gap = (part, *skips), next(gaps)
        packed, left, skipped = self.segment(part, chain(skips, [gap], gaps))
        if skipped == len(skips) <= KEPT_SKIPS and len(part) <= KEPT_LENGTH:
            self.keep(key, packed, gap - left)
        return packed, left

    def encode(self, text: str, key: object = None) -> bytes:
        """Ids as unsigned 16-bit integers; none for an empty text. Under another `key` other merges are skipped."""
        if not text:
            return b""
        gaps, out = self.gaps(key), []
        gap = next(gaps)
        for unit in _UNITS.findall(" " + text):
            known = self.get(unit)
            if known and known[1] <= gap:
                out.append(known[0])
                gap -= known[1]
                continue
            parts = (unit,) if known and unit not in self.cut_units else self.parts(unit)
            for part in parts:
                packed, gap = self.vary(part, gap, gaps)
                out.append(packed)
            if not known and 1 < len(parts) and len(unit) <= KEPT_LENGTH and all(usual := [self.get(part) for part in parts]):
                self.keep(unit, b"".join(packed for packed, _ in usual), sum(merges for _, merges in usual))
                self.cut_units.add(unit)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, array("H", ids)))[1:].decode()


_encoders: dict[tuple, DropoutEncoder] = {}


def encode_with_dropout(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 1,
    variants: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """(doc_id, variant, n_ids, ids_crc32, lossless) for every row of `docs`.

    Merges are skipped anew at every place of every document, and others under
    another `seed`. A document takes one of `variants` seeds by its id.
    `lossless` says whether the ids decode to the text. A null text counts as
    empty and has no ids. With `with_ids` the column `ids` has them as
    little-endian unsigned 16-bit integers.
    """

    def run(batches):
        keys = [(model_path, dropout, seed * variants + variant) for variant in range(variants)]
        for key in keys:
            if key not in _encoders:
                _encoders[key] = DropoutEncoder(*key)
        for doc_ids, texts in batches:
            rows = []
            for doc_id, text in zip(doc_ids, texts):
                variant = zlib.crc32(str(doc_id).encode()) % variants
                model = _encoders[keys[variant]]
                ids = model.encode(text, doc_id)
                row = (doc_id, variant, len(ids) // 2, zlib.crc32(ids), model.decode(ids) == text)
                rows.append((*row, ids) if with_ids else row)
            yield list(zip(*rows))

    schema = "doc_id long, variant int, n_ids long, ids_crc32 long, lossless boolean" + ", ids binary" * with_ids
    rows = docs.select(F.col(f"`{id_col}`").cast("long"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    return map_columns(rows, run, schema)
