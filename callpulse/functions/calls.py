"""Column expressions for calls: voicemail detection, classification, billed minutes and time keys."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Classes that count as a completed call (the "completed family").
COMPLETED_FAMILY = ("good_calls", "short_calls", "completed")

# Spanish phrases of answering-machine greetings; a transcript containing any of them, ignoring case,
# is a voicemail. Accents as written.
VOICEMAIL_PHRASES = (
    "presiona la tecla numeral",
    "grabe su mensaje después del tono",
    "buzón de voz",
    "contestador",
    "por favor deja tu mensaje",
)

# A completed call with a transcript at least this long (characters) is a good call, else short.
GOOD_CALL_MIN_CHARS = 1000


def has_voicemail_keywords(transcription: Column) -> Column:
    """True when the transcript contains a voicemail phrase, ignoring case; a null transcript is false."""
    lowered = F.lower(transcription)
    return F.coalesce(reduce(or_, [lowered.contains(p) for p in VOICEMAIL_PHRASES]), F.lit(False))


def call_classification(status: Column, transcription: Column, length: Column, voicemail: Column) -> Column:
    """First match wins; the status is compared exactly, so 'Completed' stays its own class.

    A completed call with a long transcript holding a voicemail phrase falls through to 'completed',
    and a null transcription_length also gives 'completed'.
    """
    completed = status == F.lit("completed")
    has_text = transcription.isNotNull()
    return (F.when(completed & has_text & (length >= GOOD_CALL_MIN_CHARS) & ~voicemail, F.lit("good_calls"))
             .when(completed & has_text & (length < GOOD_CALL_MIN_CHARS), F.lit("short_calls"))
             .when(completed, F.lit("completed"))
             .when(status == F.lit("voice_mail"), F.lit("voicemail"))
             .otherwise(F.coalesce(status, F.lit("unknown"))))


def billed_minutes(seconds: Column) -> Column:
    """Started minutes: ceiling(seconds / 60); null stays null."""
    return F.ceil(seconds / F.lit(60)).cast("bigint")


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (0 for none)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")
