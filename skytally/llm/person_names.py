"""Common given names, titles and alphabets used to detect person names and generate synthetic ones."""

from __future__ import annotations

from dataclasses import dataclass

TITLES = "Mr Mrs Ms Miss Mx Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()


@dataclass(frozen=True)
class NamingConvention:
    """Naming rules for one script. Synthetic surnames alternate `consonants` and `vowels`, followed by a suffix."""

    script: str
    female: str
    male: str
    consonants: str
    vowels: str
    feminine_pattern: str
    feminine_endings: str
    other_endings: str


# The last convention is also the fallback for scripts not listed here.
NAMING_CONVENTIONS = (
    NamingConvention(
        script="Cyrillic",
        female="Анастасия Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Михаил Николай Павел Пётр Сергей",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        feminine_pattern="[ая]$",
        feminine_endings="нова лина рева",
        other_endings="нов лин рев",
    ),
    NamingConvention(
        script="Greek",
        female="Αγγελική Άννα Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
        male="Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        consonants="βγδζκλμνπρτ",
        vowels="αειο",
        feminine_pattern="[^ςσ]$",
        feminine_endings="πούλου δάκη λίδου",
        other_endings="πουλος δάκης λίδης",
    ),
    NamingConvention(
        script="Latin",
        female="""
            Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima Giulia
            Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie
            Mary Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula
        """,
        male="""
            Ahmed Andrew Antonio Bob Carlos Charles Christopher Daniel David Diego Edward François George Hans Henry
            Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Louis Luis Marco Matthew Michael Miguel
            Mohammed Oliver Paul Pedro Peter Pierre Richard Robert Stefan Steven Thomas William
        """,
        consonants="bdfghklmnprstv",
        vowels="aeiou",
        feminine_pattern="a$",
        feminine_endings="na lia ra ska",
        other_endings="son ner ton ley rez mont",
    ),
)

# Maps each character class (a Java regex) to the first and last characters of its replacement range.
ALPHABETS = {
    r"\p{N}": "09",
    r"[\p{IsCyrillic}&&\p{Lu}]": "АЯ",
    r"\p{IsCyrillic}": "ая",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΡ",
    r"\p{IsGreek}": "αρ",
    r"\p{IsArabic}": "اغ",
    r"\p{IsHebrew}": "את",
    r"\p{IsDevanagari}": "कन",
    r"\p{IsHiragana}": "あん",
    r"\p{IsKatakana}": "アン",
    r"\p{IsHangul}": "가갛",
    r"\p{IsHan}": "一什",
    r"\p{Lu}": "AZ",
    r"\p{L}": "az",
}
