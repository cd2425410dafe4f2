"""Email and phone number normalization for matching and deduplication."""

from __future__ import annotations


def email_dedup_key(email: str) -> str:
    """Build the source's unique key for an email: case- and accent-insensitive, but whitespace-sensitive.

    The collation treats different space characters as equal and ignores control characters, so their hex codes
    are appended.
    """
    invisible_chars_hex = (
        rf"hex(regexp_replace({email}, r'[^\p{{Z}}\p{{Cc}}\p{{Cf}}]+', ''))"
    )
    return f"collate({email} || ' ' || {invisible_chars_hex}, 'UNICODE_CI_AI')"


def clean_email(email: str) -> str:
    """Trim and lowercase an email for display and identity matching."""
    return f"lower(trim({email}))"


def phone_digits(phone_number: str) -> str:
    """Strip non-digit characters from a phone number."""
    return f"regexp_replace({phone_number}, '[^0-9]', '')"
