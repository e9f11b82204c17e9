"""Splitting text so that a SentencePiece BPE model can encode it word by word.

When no piece of the vocabulary has a space after another character, no merge
crosses such a place. A text is then encoded exactly by encoding each run of
spaces with the word behind it on its own, and words can be cached.
"""

from __future__ import annotations

import re

import sentencepiece as spm

SPACE = "▁"
#: Words kept in a task's cache before it is emptied.
CACHE_WORDS = 200_000

_SPACED = re.compile(" +[^ ]*")


def load_model(model: bytes) -> spm.SentencePieceProcessor:
    """Load a model and check that its words can be encoded one by one."""
    sp = spm.SentencePieceProcessor(model_proto=model)
    crossing = re.compile(f"[^{SPACE}]{SPACE}")
    if any(crossing.search(sp.id_to_piece(i)) for i in range(sp.get_piece_size())):
        raise ValueError("the model has pieces that run across words")
    if sp.encode("a  b", out_type=str)[0] != f"{SPACE}a" or sp.decode(sp.encode(" a  b ")) != " a  b ":
        raise ValueError("the model must keep white space and add a leading space")
    return sp


def split_words(text: str | None) -> list[str]:
    """The words of a text, each without the one space that the model puts before it.

    Further spaces stay with the word behind them. A single space at the end
    gives an empty word.
    """
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if text[0] == " " or "  " in text:
        return [w[1:] for w in _SPACED.findall(" " + text)]
    return text.split(" ")


def encode_words(sp: spm.SentencePieceProcessor, words: list[str]) -> list[list[int]]:
    """Ids of each word; the empty word is a lone space."""
    lone = [sp.piece_to_id(SPACE)]
    return [ids or lone for ids in sp.encode(words, num_threads=1)]
