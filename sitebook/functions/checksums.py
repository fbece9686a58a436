"""Checksum validation for Czech bank account numbers and company ids."""

from collections.abc import Sequence

from sitebook.functions.text import matches

# National formats and their modulo-11 weights, leftmost digit first.
# An account is [prefix-]number/bank; a company id is seven digits and a check digit.
ACCOUNT_PATTERN = r"\A(?:([0-9]{2,6})-)?([0-9]{1,10})/[0-9]{4}\z"
ACCOUNT_WEIGHTS = (6, 3, 7, 9, 10, 5, 8, 4, 2, 1)
COMPANY_ID_PATTERN = r"\A([0-9]{7})([0-9])"
COMPANY_ID_WEIGHTS = (8, 7, 6, 5, 4, 3, 2)
VAT_COUNTRY = "CZ"


def weighted_sum(digits: str, weights: Sequence[int]) -> str:
    """Return the weighted sum of the digits in a numeric string.

    The terms are unrolled because a higher-order array function would fall back from codegen.
    """
    terms = (
        f"{weight} * (CAST({digits} AS BIGINT) DIV {10**exponent} % 10)"
        for exponent, weight in enumerate(reversed(weights))
    )
    return f"({' + '.join(terms)})"


def _extract_padded_digits(text: str, pattern: str, group: int, width: int) -> str:
    """Extract a zero-padded capture group. No match gives all zeros, so casts never fail."""
    return f"lpad(regexp_extract({text}, r'{pattern}', {group}), {width}, '0')"


def split_account_number(account: str) -> tuple[str, str]:
    """Return the prefix and number of a well-formed account, each padded to ten digits."""
    width = len(ACCOUNT_WEIGHTS)
    return (
        _extract_padded_digits(account, ACCOUNT_PATTERN, 1, width),
        _extract_padded_digits(account, ACCOUNT_PATTERN, 2, width),
    )


def account_prefix(account: str) -> str:
    """Return the prefix padded to ten digits, or null if the account is malformed."""
    return f"IF({matches(account, ACCOUNT_PATTERN)}, {split_account_number(account)[0]}, NULL)"


def account_number(account: str) -> str:
    """Return the number padded to ten digits, or null if the account is malformed."""
    return f"IF({matches(account, ACCOUNT_PATTERN)}, {split_account_number(account)[1]}, NULL)"


def account_valid(account: str) -> str:
    """Return 1 if the account is well-formed and both parts pass the modulo-11 check, else 0."""
    conditions = [matches(account, ACCOUNT_PATTERN)]
    conditions += [
        f"{weighted_sum(part, ACCOUNT_WEIGHTS)} % 11 = 0"
        for part in split_account_number(account)
    ]
    return f"IF({' AND '.join(conditions)}, 1, 0)"


def account_reason(account: str) -> str:
    """Return 'ok' or the account's failure reason: 'null', 'format' or 'checksum'."""
    return reason(account, ACCOUNT_PATTERN, account_valid(account))


def company_check_digit(company_id: str) -> str:
    """Compute the expected check digit (the eighth digit) of a well-formed company id."""
    base_digits = _extract_padded_digits(
        company_id, COMPANY_ID_PATTERN, 1, len(COMPANY_ID_WEIGHTS)
    )
    return (
        f"CAST((11 - {weighted_sum(base_digits, COMPANY_ID_WEIGHTS)} % 11) % 10 AS INT)"
    )


def expected_digit(company_id: str) -> str:
    """Like `company_check_digit`, but return null if the id is malformed."""
    return f"IF({matches(company_id, COMPANY_ID_PATTERN)}, {company_check_digit(company_id)}, NULL)"


def company_id_valid(company_id: str) -> str:
    """Return 1 if the id starts with seven digits followed by the correct check digit, else 0."""
    actual_digit = f"regexp_extract({company_id}, r'{COMPANY_ID_PATTERN}', 2)"
    return (
        f"IF({actual_digit} = CAST({company_check_digit(company_id)} AS STRING), 1, 0)"
    )


def company_id_reason(company_id: str) -> str:
    """Return 'ok' or the id's failure reason: 'null', 'format' or 'checksum'."""
    return reason(company_id, COMPANY_ID_PATTERN, company_id_valid(company_id))


def reason(text: str, pattern: str, valid_flag: str) -> str:
    """Return the first failed check, or 'ok', given a format pattern and a checksum flag."""
    return f"""
        CASE WHEN {text} IS NULL OR {text} = '' THEN 'null'
             WHEN NOT {matches(text, pattern)} THEN 'format'
             WHEN {valid_flag} = 0 THEN 'checksum'
             ELSE 'ok'
        END"""


def vat_id_of(company_id: str) -> str:
    """Build the VAT id for a company id. A null id yields only the country code."""
    return f"concat_ws('', '{VAT_COUNTRY}', {company_id})"
