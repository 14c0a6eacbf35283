"""Very common words of four languages."""

COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "is", "it", "that", "was", "for", "on", "with", "as", "be", "at", "by", "this", "from", "or", "an", "which", "not", "are", "but"),
    "de": ("der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "auch", "es", "an", "werden", "aus", "er", "hat", "dass", "sie", "nach"),
    "fr": ("le", "la", "les", "des", "et", "un", "une", "du", "en", "que", "qui", "dans", "pour", "par", "sur", "pas", "plus", "au", "avec", "ce", "il", "sont", "elle", "de"),
    "es": ("el", "los", "las", "del", "y", "que", "en", "un", "una", "por", "con", "no", "para", "su", "al", "lo", "como", "más", "pero", "sus", "se", "la", "de"),
}
