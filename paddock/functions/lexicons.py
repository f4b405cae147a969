"""Built-in word tables for fan post translation and sentiment, applied as map lookups.

The tables hold common words of everyday language. They are fixed literals,
compiled into ``map`` expressions evaluated per word inside each task: no join,
no shuffle, no Python. Jobs with better tables of their own pass those in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common French, German and Spanish words with their English rendering.
GLOSSARIES = {
    "fr": {
        "aimer": "love", "année": "year", "aussi": "also", "avec": "with", "beau": "beautiful",
        "beaucoup": "much", "belle": "beautiful", "bien": "well", "bon": "good", "bonjour": "hello",
        "bonne": "good", "cette": "this", "chaque": "each", "comme": "like", "contre": "against",
        "course": "race", "dans": "in", "demain": "tomorrow", "dernier": "last", "deux": "two",
        "difficile": "difficult", "elle": "she", "encore": "again", "ensemble": "together",
        "est": "is", "et": "and", "facile": "easy", "fin": "end", "fort": "strong", "grand": "big",
        "grande": "big", "heureux": "happy", "hier": "yesterday", "homme": "man", "ici": "here",
        "il": "he", "jamais": "never", "je": "I", "jour": "day", "le": "the", "la": "the",
        "les": "the", "lent": "slow", "maintenant": "now", "mais": "but", "mauvais": "bad",
        "meilleur": "best", "merci": "thanks", "moins": "less", "monde": "world", "nous": "we",
        "nouveau": "new", "nuit": "night", "ou": "or", "où": "where", "parce": "because",
        "pas": "not", "perdre": "lose", "perdu": "lost", "petit": "small", "peur": "fear",
        "pire": "worst", "pluie": "rain", "plus": "more", "pour": "for", "pourquoi": "why",
        "premier": "first", "problème": "problem", "rapide": "fast", "rien": "nothing",
        "sans": "without", "semaine": "week", "soleil": "sun", "sous": "under", "sur": "on",
        "temps": "time", "toujours": "always", "tout": "all", "triste": "sad", "trois": "three",
        "trop": "too", "très": "very", "un": "a", "une": "a", "victoire": "win", "vie": "life",
        "vite": "quickly", "voiture": "car", "vous": "you", "vrai": "true", "équipe": "team",
    },
    "de": {
        "aber": "but", "alle": "all", "als": "as", "auch": "also", "auf": "on", "auto": "car",
        "beste": "best", "besser": "better", "das": "the", "dank": "thanks", "danke": "thanks",
        "der": "the", "die": "the", "dieser": "this", "drei": "three", "ein": "a", "eine": "a",
        "einfach": "easy", "ende": "end", "er": "he", "erste": "first", "falsch": "wrong",
        "freude": "joy", "freund": "friend", "für": "for", "ganz": "whole", "gegen": "against",
        "gestern": "yesterday", "gewinnen": "win", "gewonnen": "won", "glück": "luck",
        "glücklich": "happy", "groß": "big", "gut": "good", "gute": "good", "guten": "good",
        "heute": "today", "hier": "here", "ich": "I", "immer": "always", "ist": "is",
        "jahr": "year", "jeder": "every", "jetzt": "now", "kein": "no", "klein": "small",
        "langsam": "slow", "leben": "life", "leider": "unfortunately", "letzte": "last",
        "liebe": "love", "mannschaft": "team", "mehr": "more", "mit": "with", "morgen": "tomorrow",
        "nacht": "night", "neu": "new", "nicht": "not", "nichts": "nothing", "nie": "never",
        "oder": "or", "ohne": "without", "problem": "problem", "regen": "rain", "rennen": "race",
        "schlecht": "bad", "schnell": "fast", "schwer": "difficult", "schön": "beautiful",
        "sehr": "very", "sie": "she", "sieg": "win", "sonne": "sun", "stark": "strong",
        "tag": "day", "traurig": "sad", "um": "around", "und": "and", "unter": "under",
        "verloren": "lost", "viel": "much", "von": "from", "wahr": "true", "warum": "why",
        "was": "what", "welt": "world", "weniger": "less", "wir": "we", "wo": "where",
        "woche": "week", "zeit": "time", "zu": "too", "zusammen": "together", "zwei": "two",
    },
    "es": {
        "ahora": "now", "amigo": "friend", "amor": "love", "aquí": "here", "ayer": "yesterday",
        "año": "year", "bien": "well", "buena": "good", "bueno": "good", "cada": "each",
        "carrera": "race", "coche": "car", "como": "like", "con": "with", "contra": "against",
        "cuando": "when", "de": "of", "difícil": "difficult", "donde": "where", "dos": "two",
        "día": "day", "el": "the", "ella": "she", "en": "in", "equipo": "team", "es": "is",
        "este": "this", "feliz": "happy", "fin": "end", "fuerte": "strong", "fácil": "easy",
        "ganar": "win", "gracias": "thanks", "grande": "big", "hola": "hello", "hoy": "today",
        "junto": "together", "la": "the", "las": "the", "lento": "slow", "lluvia": "rain",
        "los": "the", "malo": "bad", "mala": "bad", "mañana": "tomorrow", "mejor": "best",
        "menos": "less", "miedo": "fear", "muy": "very", "más": "more", "mucho": "much",
        "mundo": "world", "nada": "nothing", "noche": "night", "nosotros": "we", "nuevo": "new",
        "nunca": "never", "o": "or", "para": "for", "peor": "worst", "pequeño": "small",
        "perder": "lose", "perdido": "lost", "pero": "but", "por": "by", "porque": "because",
        "primero": "first", "problema": "problem", "rápido": "fast", "semana": "week",
        "siempre": "always", "sin": "without", "sobre": "about", "sol": "sun", "también": "also",
        "tiempo": "time", "todo": "all", "tres": "three", "triste": "sad", "un": "a", "una": "a",
        "verdad": "truth", "victoria": "win", "vida": "life", "y": "and", "yo": "I", "último": "last",
    },
}

# Common English words that carry praise or joy, and those that carry blame or sorrow.
POSITIVE_WORDS = (
    "admire", "amazing", "awesome", "beautiful", "best", "better", "bravo", "brave", "bright",
    "brilliant", "calm", "celebrate", "charming", "cheerful", "clever", "comfortable",
    "congratulations", "cool", "delicious", "delight", "delighted", "easy", "elegant", "enjoy",
    "enjoyed", "excellent", "excited", "exciting", "fabulous", "fair", "fantastic", "favourite",
    "fine", "friendly", "fun", "generous", "genius", "glad", "glorious", "good", "grateful", "great",
    "happy", "helpful", "hero", "honest", "hope", "impressive", "incredible", "inspiring", "joy",
    "kind", "legend", "love", "loved", "lovely", "lucky", "magnificent", "marvellous", "nice",
    "outstanding", "perfect", "pleasant", "pleased", "positive", "pretty", "proud", "relaxed",
    "reliable", "remarkable", "safe", "smart", "smile", "smooth", "special", "strong", "success",
    "super", "superb", "sweet", "terrific", "thanks", "thrilled", "victory", "welcome", "well",
    "win", "wise", "won", "wonderful",
)
NEGATIVE_WORDS = (
    "afraid", "angry", "annoyed", "annoying", "ashamed", "awful", "bad", "bitter", "boring",
    "broken", "careless", "chaos", "cheat", "confused", "crash", "crazy", "cruel", "cry", "damage",
    "danger", "dangerous", "death", "depressing", "difficult", "dirty", "disappointed",
    "disappointing", "disaster", "disgusting", "dreadful", "dull", "embarrassing", "error", "evil",
    "fail", "failed", "failure", "fake", "fault", "fear", "furious", "guilty", "hate", "hated",
    "horrible", "hurt", "injured", "jealous", "lie", "lonely", "lose", "loser", "lost", "mess",
    "miserable", "mistake", "nasty", "nervous", "pain", "painful", "pathetic", "poor", "problem",
    "regret", "ridiculous", "rotten", "rude", "sad", "scared", "selfish", "shame", "shocking",
    "sick", "slow", "sorry", "stupid", "suffer", "terrible", "tired", "tragic", "ugly", "unfair",
    "unhappy", "unlucky", "upset", "useless", "weak", "worried", "worse", "worst", "wrong",
)

# Labels a sentiment answer may take, and the guard labels around them.
SENTIMENT_LABELS = ("positive", "neutral", "negative")
NO_TEXT = "no text"
NO_MODEL_RESPONSE = "no model response"
ERROR = "error"
# Texts are scored on this many leading characters, as the sentiment service did.
SENTIMENT_WINDOW = 1000
# Texts shorter than this are neither translated nor scored.
MIN_TEXT_CHARS = 3

PUNCT_SUFFIX = r"[.!?,]*$"


def _map(table: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv])


def _words(text: Column) -> Column:
    return F.filter(F.split(text, " ", -1), lambda w: w != "")


def word_core(word: Column) -> Column:
    """A word as the tables list it: lower case, without punctuation at its end."""
    return F.lower(F.regexp_replace(word, PUNCT_SUFFIX, ""))


def glossary_translate(text: Column, language: Column) -> Column:
    """Word-by-word English rendering of a cleaned text in the given language; unknown
    words, and texts in languages without a glossary, stay as they are."""
    def render(glossary: Column) -> Column:
        return F.array_join(F.transform(_words(text), lambda w: F.coalesce(
            F.concat(F.element_at(glossary, word_core(w)), F.regexp_extract(w, PUNCT_SUFFIX, 0)), w)), " ")
    out = text
    for code, table in GLOSSARIES.items():
        out = F.when(language == code, render(_map(table))).otherwise(out)
    return out


def lexicon_score(text: Column) -> Column:
    """Positive less negative words of a text, by the built-in word lists."""
    lexicon = _map(dict.fromkeys(POSITIVE_WORDS, 1) | dict.fromkeys(NEGATIVE_WORDS, -1))
    weights = F.transform(_words(text), lambda w: F.coalesce(F.element_at(lexicon, word_core(w)),
                                                             F.lit(0)))
    return F.aggregate(weights, F.lit(0), lambda acc, x: acc + x)


def score_to_answer(score: Column) -> Column:
    """A sentiment answer from a lexicon score."""
    return (F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def guard_sentiment(text: Column, answer: Column, failed: Column | None = None) -> Column:
    """The stored label: 'no text' under three characters, 'error' on failure, else the
    answer lower-cased and stripped when it is a valid label, or 'no model response'."""
    failed = failed if failed is not None else F.lit(False)
    cleaned = F.lower(F.regexp_replace(answer, r"^\s+|\s+$", ""))
    valid = cleaned.isin(*SENTIMENT_LABELS)
    return (F.when(F.coalesce(F.length(text), F.lit(0)) < MIN_TEXT_CHARS, F.lit(NO_TEXT))
            .when(F.coalesce(failed, F.lit(False)), F.lit(ERROR))
            .when(F.coalesce(valid, F.lit(False)), cleaned)
            .otherwise(F.lit(NO_MODEL_RESPONSE)))
