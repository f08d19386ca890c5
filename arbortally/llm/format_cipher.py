"""Format-preserving encryption of numbers, digit strings and names, as Spark expressions.

Each cipher is a Feistel network with keyed SHA-256 as its round function. Numbers use FE1 from
Bellare, Ristenpart, Rogaway and Stegers, "Format-Preserving Encryption", 2009. FE1 is an exact
permutation of a range whose size is a product of two factors, so the output always fits the format.
"""

import hashlib
import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from arbortally.llm.expressions import let, int_div

_ROUNDS = 12


class FormatPreservingCipher:
    """Keyed permutations, with an independent key derived from `secret` for each `purpose`."""

    def __init__(self, secret: str, purpose: str):
        self._key = hmac.new(
            secret.encode(), purpose.encode(), hashlib.sha256
        ).hexdigest()

    def number(
        self, value: Column, left_size: Column | int, right_size: Column | int
    ) -> Column:
        """Encrypt an integer within the range [0, `left_size * right_size`)."""

        def apply_round(state: Column, round_no: Column) -> Column:
            left = int_div(state, right_size)
            right = state % right_size
            return (
                right * left_size
                + (left + self._noise(round_no, left_size, right_size, right))
                % left_size
            )

        return F.aggregate(_round_numbers(), value.cast("bigint"), apply_round)

    def digits(self, digits: Column) -> Column:
        """Encrypt a string of decimal digits, preserving its length, which must be from 2 to 18."""

        def encrypt(plaintext: Column) -> Column:
            length = F.length(plaintext)
            left_size, right_size = (
                F.pow(10.0, rounding(length / 2)).cast("bigint")
                for rounding in (F.floor, F.ceil)
            )
            return F.lpad(
                self.number(plaintext, left_size, right_size).cast("string"),
                length,
                "0",
            )

        return let(digits, encrypt)

    def name(self, name: Column) -> Column:
        """Encrypt a name, mapping letters to letters and digits to digits and preserving the rest.

        Case is preserved but does not affect the permutation. A letter outside a-z is first mapped
        into that range, based on the key and the full name.
        """

        def to_lower_ascii(char: Column, position: Column) -> Column:
            substitute = F.char(
                ord("a") + self._noise("plain", position, F.lower(name)) % 26
            )
            lowered = F.lower(char)
            return F.when(F.octet_length(lowered) > 1, substitute).otherwise(lowered)

        def apply_round(chars: Column, round_no: Column) -> Column:
            # The two Feistel halves are the characters at even and odd positions.
            fixed_half = F.array_join(
                F.filter(chars, lambda _, i: (i + round_no) % 2 == 1), ""
            )

            def shift_char(char: Column, position: Column) -> Column:
                result = F.when((position + round_no) % 2 == 1, char)
                for alphabet in (string.ascii_lowercase, string.digits):
                    base = ord(alphabet[0])
                    shifted = (
                        F.ascii(char)
                        - base
                        + self._noise(round_no, position, fixed_half)
                    )
                    in_alphabet = char.between(alphabet[0], alphabet[-1])
                    result = result.when(
                        in_alphabet, F.char(base + shifted % len(alphabet))
                    )
                return result.otherwise(char)

            return F.transform(chars, shift_char)

        def restore_case(original: Column, encrypted: Column) -> Column:
            return F.when(original == F.lower(original), encrypted).otherwise(
                F.upper(encrypted)
            )

        original_chars = F.split(name, "")
        encrypted_chars = F.aggregate(
            _round_numbers(), F.transform(original_chars, to_lower_ascii), apply_round
        )
        return F.array_join(
            F.zip_with(original_chars, encrypted_chars, restore_case), ""
        )

    def _noise(self, *inputs: Column | int | str) -> Column:
        """Return a 60-bit keyed hash of `inputs` that is unpredictable without the key."""
        digest = F.sha2(F.concat_ws("|", F.lit(self._key), *map(F.lit, inputs)), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def _round_numbers() -> Column:
    return F.sequence(F.lit(1), F.lit(_ROUNDS))
