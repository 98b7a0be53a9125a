"""Word lists for detecting person names and generating surrogates, by script and gender."""

from __future__ import annotations

from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
UNGENDERED = "given_name"
SURNAME = "surname"
FEMALE_SURNAME = "female_surname"

# Honorifics. Capitalised words that follow one are treated as a name.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Mme Madame Sra Señora",
    MALE: "Mr Sir Herr Monsieur Señor",
    UNGENDERED: "Dr Prof",
}

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "mein Name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "меня зовут",
    "με λένε",
)

# Particles that may precede a surname.
PARTICLES = "da de del den der di du la van von"

# Suffixes of female given names in Russian and Greek.
FEMALE_NAME_ENDINGS = "а я α ά η ή ω ώ"

# Suffixes of female surnames in Russian and Greek.
FEMALE_SURNAME_ENDINGS = "ова ева ёва ина ая ου ού η"


@dataclass(frozen=True)
class Script:
    """A script's common `names` by kind, plus the letters and `endings` used to generate synthetic names."""

    names: dict[str, str]
    consonants: str
    vowels: str
    endings: dict[str, str]


SCRIPTS = {
    "Latin": Script(
        names={
            FEMALE: """Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah Isabel Jane
                Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria Marie Mary Monika
                Olivia Sarah Sophie Susan""",
            MALE: """Andrew Antonio Carlos Charles Daniel David Edward François George Hans Jacques James Javier
                John José Joseph Juan Klaus Louis Lukas Matthew Michael Paul Peter Pierre Richard Robert
                Stefan Thomas William""",
            UNGENDERED: "Alex Casey Dominique Jamie Jordan Kim Morgan Robin Sasha Taylor",
            SURNAME: """Abbott Becker Carver Delgado Dubois Ellis Fischer Foster Garnier Hartley Ibarra Keller Lambert
                Mercer Navarro Norris Ortega Porter Quinn Ramsey Sutton Turner Vogel Walsh""",
        },
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        endings={
            FEMALE: "na lia ssa",
            MALE: "rt nus ldo",
            UNGENDERED: "n l ry",
            SURNAME: "son ley ford",
        },
    ),
    "Cyrillic": Script(
        names={
            FEMALE: "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
            SURNAME: "Волков Зайцев Козлов Лебедев Морозов Новиков Орлов Соколов",
            FEMALE_SURNAME: "Волкова Зайцева Козлова Лебедева Морозова Новикова Орлова Соколова",
        },
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        endings={
            FEMALE: "на лия",
            MALE: "слав мир",
            SURNAME: "нов рин",
            FEMALE_SURNAME: "нова рина",
        },
    ),
    "Greek": Script(
        names={
            FEMALE: "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
            MALE: "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
            SURNAME: "Αλεξόπουλος Βλάχος Καραγιάννης Μακρής Νικολαΐδης",
            FEMALE_SURNAME: "Αλεξοπούλου Βλάχου Καραγιάννη Μακρή Νικολαΐδη",
        },
        consonants="βγδκλμνπρστ",
        vowels="αειο",
        endings={
            FEMALE: "νία τίνα",
            MALE: "νίκος κλής",
            SURNAME: "ρίδης λάκης",
            FEMALE_SURNAME: "ρίδη λάκη",
        },
    ),
}

# Replacement characters for addresses, by script. Letters from any other script fall back to Latin.
LATIN_LETTERS = "abcdefghijklmnopqrstuvwxyz"
LETTERS = {
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρτυφχψω",
    "Arabic": "ابتجحدرزسشصطعفقكلمنهوي",
    "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת",
    "Devanagari": "कखगचजटडतदनपबमयरलवसह",
    "Han": "山川田中木林森水火金土日月天文明华安平",
    "Hiragana": "あいうえおかきくけこさしすせそたちつてと",
    "Katakana": "アイウエオカキクケコサシスセソタチツテト",
    "Hangul": "가나다라마바사아자차카타파하",
}
