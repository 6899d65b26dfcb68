"""Lookup from language codes to language names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName, as_column

# Maps the status feed's language codes to report labels. Downstream consumers match on the labels, so do not
# change their spelling.
LANGUAGE_NAMES = {
    "am": "Amharic",
    "ar": "Arabic",
    "hy": "Armennian",
    "bn": "Bengali",
    "bg": "bulgarian",
    "my": "burmese",
    "zh": "Chinese",
    "cs": "Czech",
    "da": "Danish",
    "nl": "Dutch",
    "en": "English",
    "et": "Estonian",
    "fi": "Finnish",
    "fr": "French",
    "ka": "Georgian",
    "de": "German",
    "el": "Greek",
    "gu": "Gujarati",
    "ht": "Haitian",
    "iw": "Hebrew",
    "hi": "Hindi",
    "hu": "Hungarian",
    "is": "Icelandic",
    "in": "Indonesian",
    "it": "Italian",
    "ja": "Japanese",
    "kn": "Kannada",
    "km": "Khmer",
    "ko": "Korean",
    "lo": "Lao",
    "lv": "Latvian",
    "lt": "Lithuanian",
    "ml": "Malayalam",
    "dv": "Maldivian",
    "mr": "Marathi",
    "ne": "Nepali",
    "no": "Norwegian",
    "or": "Oriya",
    "pa": "Panjabi",
    "ps": "Pashto",
    "fa": "Persian",
    "pl": "Polish",
    "pt": "Portuguese",
    "ro": "Romanian",
    "ru": "Russian",
    "sr": "Serbian",
    "sd": "Sindhi",
    "si": "Sinhala",
    "sk": "Slovak",
    "sl": "Slovenian",
    "ckb": "Sorani Kurdish",
    "es": "Spanish",
    "sv": "Swedish",
    "tl": "tagalog",
    "ta": "Tamil",
    "te": "Telugu",
    "th": "Thai",
    "bo": "Tibetan",
    "tr": "Turkish",
    "uk": "Ukrainian",
    "ur": "Urdu",
    "ug": "Uyghur",
    "vi": "Vietnamese",
    "cy": "Welsh",
    "und": "undefined",
    "ca": "French Canada",
    "eu": "Basque",
}


def language_name(
    code: ColumnOrName, names: Mapping[str, str] = LANGUAGE_NAMES, strict: bool = False
) -> Column:
    """Look up the language name for ``code`` by exact match.

    An unknown or null code returns null or, if ``strict``, fails the job with an error that includes the code.
    """
    code = as_column(code)
    codes, labels = (
        F.lit(list(strings)).cast("array<string>")
        for strings in (names, names.values())
    )
    name = F.try_element_at(F.map_from_arrays(codes, labels), code)
    if not strict:
        return name
    return F.coalesce(
        name, F.raise_error(F.format_string("no name for language code [%s]", code))
    )
