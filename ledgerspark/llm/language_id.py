"""Language of every text: first the language family, then the language within it.

A one-versus-one vote of linear support vector machines picks the family; a second vote, among
the languages of that family only, tells close relatives apart. Both look at hashed letter
trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.linear_models import PairwiseVote

#: Language codes by family. A code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "ug", "uz"],
    "uralic": ["et", "fi", "hu"],
    "semitic": ["am", "ar", "he", "mt"],
    "dravidian": ["kn", "ml", "ta", "te"],
}
UNDETERMINED = "und"

_FEATURES = 1024
_SPACES = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
_CHUNK = 256


def letter_profile(text: str) -> np.ndarray:
    """Hashed trigram counts of the lower-case letters, damped and scaled to length 1, with a bias."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_SPACES) + b" ", np.uint8).astype(np.uint32)
    mixed = raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA6B) + raw[2:] * np.uint32(0xC2B2AE35)
    counts = np.sqrt(np.bincount(mixed >> np.uint32(22), minlength=_FEATURES))
    return np.append(counts / max(np.linalg.norm(counts), 1e-9), 0.3)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    families: PairwiseVote
    members: dict[str, PairwiseVote]

    @staticmethod
    def fit(profiles: np.ndarray, languages: np.ndarray) -> LanguageModel:
        family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
        families = np.array([family_of.get(code, code) for code in languages.tolist()])
        members = {f: PairwiseVote.fit(profiles[families == f], languages[families == f]) for f in set(families.tolist())}
        return LanguageModel(PairwiseVote.fit(profiles, families), members)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        profiles = np.array([letter_profile(text) for text in texts])
        family, sure = self.families.choose(profiles)
        found: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(texts)
        for k in set(family.tolist()):
            rows = np.flatnonzero(family == k)
            vote = self.members[self.families.labels[k]]
            language, surer = vote.choose(profiles[rows])
            for row, code, score in zip(rows.tolist(), language.tolist(), (sure[rows] * surer).tolist(), strict=True):
                found[row] = (vote.labels[code], score)
        return found


def fit_language_model(labelled: DataFrame, training_rows: int = 3000) -> LanguageModel | None:
    """Fit on about `training_rows` texts, shared evenly by the languages; None if none has a letter.

    `labelled` has doc_id, text and lang. Rows are picked by a hash of their id.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    each = max(2, training_rows // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    luck = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 20)) / (1 << 20)

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, letter_profile(text).astype(np.float32).tobytes()) for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True) if has_letter(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["lang", "profile"])

    sample = labelled.where(luck < share[F.col("lang")]).select("lang", "text").mapInArrow(profiles, "lang string, profile binary").collect()
    if not sample:
        return None
    sample.sort()
    rows = np.array([np.frombuffer(r["profile"], np.float32) for r in sample], dtype=np.float64)
    return LanguageModel.fit(rows, np.array([r["lang"] for r in sample], dtype=object))


def identify_languages(documents: DataFrame, learn_from: Column, training_rows: int = 3000) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of `documents` (doc_id, text, lang).

    `learn_from` marks the rows whose `lang` may be learned; predictions look at the text alone.
    A text that is null or has no letter gets `und` and 0, as does every text when no labelled row
    has letters. Repeated rows, and rows without an id, each get their own result row.
    """
    model = fit_language_model(documents.where(learn_from).select("doc_id", "text", "lang"), training_rows)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNK):
                part = batch.slice(start, _CHUNK)
                texts = part["text"].to_pylist()
                known = [k for k, text in enumerate(texts) if model and has_letter(text)]
                found = [(UNDETERMINED, 0.0)] * len(texts)
                for k, result in zip(known, model.predict([texts[k] for k in known]) if known else [], strict=True):
                    found[k] = result
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
