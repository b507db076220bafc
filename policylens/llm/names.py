"""Personal names in running text.

A name shows by a form of address, a byline, a signature or a common first name.  Once a
text has shown a name, each of its words counts as a name wherever it stands in that text,
so that "Maria Rossi", "Rossi" and "ROSSI" are all found.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

_UPPER = "A-ZÀ-ÖØ-ÞŒŠŽА-ЯЁ"
_PARTICLES = "von|van|der|den|dem|de|del|della|di|da|dos|du|la|le|zu|zur|ten|ter|y"
#: What joins the words of one name: a space or hyphen, with particles or initials between.
_JOINT = rf"(?:[ '’-]|(?: (?:{_PARTICLES}))+ | (?:[{_UPPER}]\. ?)+)"
#: A name from its first capital on; the first word may be written small after a form of address.
MORE_WORDS = rf"(?:{_JOINT}[{_UPPER}][^\W\d_]+){{0,3}}"
_NAME = re.compile(rf"(?:[{_UPPER}]\. ?){{0,2}}[{_UPPER}][^\W\d_]+{MORE_WORDS}")
_BETWEEN = re.compile(_JOINT)
_WORD = re.compile(r"[^\W\d_]+")
_CAPITALISED = re.compile(rf"[{_UPPER}](?<!\w.)(?:[^\W\d_]+|\.(?= ?[{_UPPER}]))")
PARTICLES = frozenset(_PARTICLES.split("|"))

#: Endings of the text before a name that are worth a closer look.
_HINTS = ("by ", "By ", "BY ", "von ", "Von ", "par ", "Par ", "por ", "Por ", ": ", "\n", "\n ", "- ", "— ")
_BYLINE = re.compile(
    r"(?im:\b(?:written|posted|reported|reviewed|edited|translated|compiled|prepared|submitted|signed|story|text|photos?|words"
    r"|geschrieben|verfasst|übersetzt|écrit|rédigé|publié|traduit|escrito|publicado|traducido)\s(?:by|von|par|por)\s"
    r"|\b(?:author|autor|autora|auteur|autorin|verfasser|editor|name|nom|nombre|from|signed|contact|kontakt)\s?:\s)\Z")
_LINE_BYLINE = re.compile(r"(?im:^[ \t*_]*(?:by|von|par|por)\s)\Z")
_AFTER_BYLINE = re.compile(r"[ \t*_.]*(?:\Z|[\n\r,|(]|(?:and|und|et|y)\b)")
_CLOSING = re.compile(
    r"(?i:\b(?:regards|sincerely|yours|truly|faithfully|cheers|thanks|thank you|wishes|best|love|gr(?:ü|ue)(?:ß|ss)en?|gru(?:ß|ss)"
    r"|cordialement|salutations|amicalement|saludos?|atentamente|cordialmente)[ \t]*[,.!]?\s*\n\s*(?:[-—] ?)?|^-- ?\n\s*|\n-- ?\n\s*)\Z")
_LINE_END = re.compile(r"[ \t.,]*(?:\Z|[\n\r])")

#: Words that can follow a form of address or open a sentence, but are no names.
_PLAIN = frozenset("""
a an and are as at be but by can did do for from had has have he her his how i if in is it its my no not of on or our she so that the their then there
they this to was we were what when where who will with you your
aber als am an auf aus bei das dem den der des die doch ein eine einer er es für haben hat ich ihr im ist mit nach nicht oder sein sie sind und vom von war wie wir zu zum zur
au aux avec ce ces cette dans de des donc du elle en est et il ils je la le les leur mais nous ou par pas pour que qui sa se ses son sont sur un une vous
al como con del el ella ellos es esta este fue ha la las lo los más muy no para pero por que se ser si sin su sus un una y ya yo
mr mrs ms miss herr frau monsieur madame mme señor señora sr sra don doña dr prof
""".split())

#: First names that are no ordinary words, so that they count on their own.
_FIRST = frozenset("""
aaron abdul abdullah abigail adam adele adrian agnes agnieszka ahmad ahmed aisha alan albert alberto alejandra alejandro aleksandr alessandro alexander alexandra alexandre
alexis alfred alfredo ali alice alicia alison amanda amélie amelia amir amy ana anastasia anders andré andrea andreas andrei andrés andrew angela angelika anita anja anke ann anna anne annette
anthony antoine anton antonia antonio arthur astrid axel barbara beatrice beatriz ben benjamin bernard bernd bernhard birgit björn boris brandon brenda brian bruno camille carla carlos carmen
caroline catherine cécile céline charles chloé chris christian christiane christina christine christoph christophe christopher cindy claire clara claudia claus cristina cynthia daniel daniela danielle david
deborah debra dennis derek diana diego dieter dietmar dmitri dominique donald donna dorothy douglas eduardo edward elena eleonore elisabeth elizabeth elke ellen emil emily emma emmanuel enrique eric erika
ernesto esther eugene eva evelyn fabian fatima felipe felix fernando florian franck françois françoise francesca francesco francisco franz fred frederick friedrich fritz gabriel gabriela gary
george georg georges gérard gerhard gerald giovanni giulia giuseppe gloria greg gregory guillaume günter günther gustavo hannah hans harald harold hassan heather heike heinrich heinz helen helena helga
helmut henri henry herbert holger horst hugo hussein ian ibrahim ines ingrid irene irina isabel isabella isabelle ivan jacob jacqueline jacques james jamie jan jane janet janice jason javier jean jeffrey
jennifer jens jeremy jérôme jerry jessica jesús jim joachim joan joanna johan johann johannes john jonas jonathan jörg jorge josé josef joseph joshua juan juana judith julia julian julie julien jürgen
justin karen karin karl karl-heinz katharina katherine kathleen kathryn katja katrin keith kelly kenneth kevin khalid kimberly klaus kristin kurt larry lars laura lauren laurence laurent léa leonardo leonie
linda lisa lorenzo louis louise luca lucas lucía lucie ludwig luis luisa lukas magdalena manfred manon manuel manuela marc marcel marcela marco marcus margaret margarita maria maría marianne marie
mario marion markus marta martha martin martina martine mary mathieu matteo matthew matthias maurice max maximilian megan melissa mia michael michaela michel michèle michelle miguel mikhail
mohamed mohammad mohammed monica monika monique moritz muhammad mustafa nadia nadine nancy natalia natalie nathalie nathan nicholas nicolas nicole nikolai nina noah oleg olga oliver olivia olivier omar oscar
otto pablo pamela paola paolo pascal patricia patrick paul paula pedro peter petra philip philipp philippe pierre priya rachel rafael rainer ralf ralph ramón raúl raymond rebecca regina renate renato renée
ricardo richard rita robert roberto rodrigo roger roland ronald rosa roberta rudolf ruth ryan sabine samantha samuel sandra sara sarah scott sean sebastian sergei sergio sharon shirley silke silvia simon simone
sofia sonja sophie stefan stefanie stephan stéphane stephanie stephen steven susan susanne svetlana sylvie tanja tatiana teresa theodor theresa thierry thomas thorsten tim timothy tobias tom tomás
torsten tyler ulrich ulrike ursula ute uwe valentina valérie vanessa vera verena véronique victor vincent vladimir walter werner wilhelm william wolfgang xavier yusuf yves yvonne zoe
""".split())
#: First names that are also words or places: they count before another capitalised word.
_FIRST_OF_TWO = frozenset("""
amber angel april ashley autumn bill bob bradley carol charlotte chuck crystal daisy dan dean dick don drew earl eve faith florence frank gene gilbert grace grant guy harry heath holly hope iris ivy jack jade jasmine jay
jesse joe jordan joy june kay ken lance lily mark mike nick norman olive pat pearl pete ray rich rob robin rose ruby sally sam sandy stan steve stuart sue summer ted terry tony victoria violet wade wayne
ernst rolf heide wei ming
""".split())


def _shown(text: str, start: int, word: str) -> tuple[int, int] | None:
    """The span of a name that shows itself at a capitalised word."""
    low = word.lower()
    listed = low in _FIRST
    if not (listed or low in _FIRST_OF_TWO or text.endswith(_HINTS, 0, start)):
        return None
    found = _NAME.match(text, start)
    if not found or low in _PLAIN and low not in _FIRST_OF_TWO:
        return None
    end = found.end()
    several = end > start + len(word)
    if listed or several and low in _FIRST_OF_TWO:
        return start, end
    since = max(0, start - 60)
    if several and (_BYLINE.search(text, since, start) or _LINE_BYLINE.search(text, since, start) and _AFTER_BYLINE.match(text, end)):
        return start, end
    return (start, end) if _LINE_END.match(text, end) and _CLOSING.search(text, since, start) else None


def name_mentions(text: str, addressed: Iterable[str], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of all mentions of persons outside the ``taken`` spans, which are in order.
    ``addressed`` are names already found by their form of address."""
    known = {w.lower() for name in addressed for w in _WORD.findall(name) if w[0].isupper() and len(w) > 1} - _PLAIN
    words, at, until = [], 0, 0
    for found in _CAPITALISED.finditer(text):
        start, end = found.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < end:
            continue
        if start >= until and (span := _shown(text, start, found[0])):
            until = span[1]
            known |= {w.lower() for w in _WORD.findall(text, *span) if w[0].isupper() and len(w) > 1} - _PLAIN
        words.append((start, end, found[0], start < until))
    mentions: list[tuple[int, int]] = []
    if not known:
        return mentions
    for start, end, word, within in words:
        low = word.lower()
        if low not in known and not within:
            # A genitive without an apostrophe.
            if not (low[-1] == "s" and low[:-1] in known):
                continue
            end -= 1
        if mentions and start - mentions[-1][1] < 20 and _BETWEEN.fullmatch(text, mentions[-1][1], start):
            mentions[-1] = mentions[-1][0], end
        else:
            mentions.append((start, end))
    return mentions
