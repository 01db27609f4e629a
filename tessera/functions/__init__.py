"""Column expressions shared by batch and streaming plans. All run inside the JVM."""

from tessera.functions.arith import decimal_mean, ratio
from tessera.functions.render import bag_text, delimited_line, field_text
from tessera.functions.tokens import clean_tokens, letter_runs, lower_word_runs, split_word_tokens, whitespace_tokens

__all__ = ["bag_text", "clean_tokens", "decimal_mean", "delimited_line", "field_text", "letter_runs",
           "lower_word_runs", "ratio", "split_word_tokens", "whitespace_tokens"]
