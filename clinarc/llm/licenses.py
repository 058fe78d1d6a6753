"""Find licence notices with ordered signature rules.

Every licence name is expanded into several rules: a grant ("licensed under the ..."), an
SPDX tag, the title and the title with a version.  Licence texts often come without their
title, so characteristic sentences of licence bodies and headers are rules too.  A rule runs only on texts that hold its
keyword.  Of overlapping detections, one that lies inside a detection of the same or a
higher rank is suppressed.  All of it is one column expression: texts are never shuffled.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: label | keyword that every match holds | title in lower-case words | SPDX identifier in words
LICENSES = """
mit | mit license | (?:the )?mit license | mit
mit-0 | mit no attribution | mit no attribution(?: license)? | mit 0
apache | apache | apache(?: software)? license | apache
apache-1.1 | apache | apache(?: software)? license(?: version)? 1 1 | apache 1 1
apache-2.0 | apache | apache(?: software)? license(?: version| v)? 2(?: 0)? | apache 2 0
gpl | public license | (?:gnu )?general public license | gpl
gpl-2.0 | public license | (?:gnu )?general public license(?: version| v)? 2(?: 0)? | gpl 2 0(?: only| or later)?
gpl-3.0 | public license | (?:gnu )?general public license(?: version| v)? 3(?: 0)? | gpl 3 0(?: only| or later)?
lgpl | lesser general | (?:gnu )?lesser general public license | lgpl
lgpl-2.1 | lesser general | (?:gnu )?lesser general public license(?: version| v)? 2 1 | lgpl 2 1(?: only| or later)?
lgpl-3.0 | lesser general | (?:gnu )?lesser general public license(?: version| v)? 3(?: 0)? | lgpl 3 0(?: only| or later)?
lgpl-2.0 | library general | (?:gnu )?library general public license | lgpl 2 0(?: only| or later)?
agpl-3.0 | affero | (?:gnu )?affero general public license(?:(?: version| v)? 3(?: 0)?)? | agpl 3 0(?: only| or later)?
gfdl | free documentation | (?:gnu )?free documentation license | gfdl 1 [1-3](?: only| or later)?
bsd | bsd | bsd(?: style)? license | bsd
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd)(?: license)? | bsd 2 clause
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)? | bsd 3 clause
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause|4 clause bsd)(?: license)? | bsd 4 clause
0bsd | bsd | (?:zero clause bsd|bsd zero clause|0bsd)(?: license)? | 0bsd
isc | isc license | isc license | isc
zlib | zlib | zlib(?: libpng)? license | zlib
libpng | libpng | libpng license | libpng
mpl-1.1 | mozilla public | mozilla public license(?: version| v)? 1 1 | mpl 1 1
mpl-2.0 | mozilla public | mozilla public license(?:(?: version| v)? 2(?: 0)?)? | mpl 2 0
epl-1.0 | eclipse public | eclipse public license(?: version| v)? 1(?: 0)? | epl 1 0
epl-2.0 | eclipse public | eclipse public license(?:(?: version| v)? 2(?: 0)?)? | epl 2 0
cddl | development and distribution | common development and distribution license | cddl 1 [01]
cpl-1.0 | common public | common public license | cpl 1 0
eupl | european union public | european union public licen[cs]e | eupl 1 [12]
artistic | artistic license | artistic license | artistic 1 0
artistic-2.0 | artistic license | artistic license(?: version| v)? 2(?: 0)? | artistic 2 0
boost | boost software | boost software license | bsl 1 0
unlicense | unlicense | (?:the )?unlicense | unlicense
wtfpl | wtfpl | wtfpl | wtfpl
postgresql | postgresql | postgresql license | postgresql
python | python software foundation | python software foundation license | psf 2 0
openssl | openssl | openssl license | openssl
php | php license | php license | php 3 01
ruby | ruby license | ruby license | ruby
vim | vim license | vim license | vim
x11 | x11 license | x11 license | x11
ofl-1.1 | open font | (?:sil )?open font license | ofl 1 1
odbl | database license | open database license | odbl 1 0
odc-by | open data commons | open data commons attribution license | odc by 1 0
pddl | public domain dedication | public domain dedication and license | pddl 1 0
cc0 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)? | cc0 1 0
cc-by | creative commons | creative commons attribution(?: license)?(?: [1-4] 0)? | cc by [1-4] 0
cc-by-sa | creative commons | creative commons attribution share ?alike(?: license)?(?: [1-4] 0)? | cc by sa [1-4] 0
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: license)? | cc by nd [1-4] 0
cc-by-nc | creative commons | creative commons attribution non ?commercial(?: license)? | cc by nc [1-4] 0
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike | cc by nc sa [1-4] 0
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s | cc by nc nd [1-4] 0
public-domain | public domain | public domain | public domain
all-rights-reserved | rights reserved | all rights reserved | all rights reserved
"""

#: Phrases that name a licence family on their own, and their labels.
FAMILY_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Rule templates by rank: 0 is strongest.  {name} is the title, {tag} the SPDX identifier.
TEMPLATES = (
    (0, 1.0, r"spdx license identifier {tag}"),
    (1, 0.95, r"(?:licensed|released|distributed|published|provided|available|made available) under (?:the )?(?:terms of )?(?:the )?{name}"),
    (1, 0.9, r"(?:subject to|governed by|under) the terms (?:and conditions )?of (?:the )?{name}"),
    (2, 0.7, r"(?:see|read|copy of) (?:the )?{name}"),
    (3, 0.6, r"{name}"),
)

#: label | rank | keyword that every match holds | sentence of the licence's body or header in lower-case words
SENTENCES = """
mit | 2 | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | 2 | this permission notice shall be | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0 | 1 | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files (?:the software )?to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
x11 | 2 | x consortium | the name of the x consortium shall not be used in advertising or otherwise to promote the sale use or other dealings in this software
boost | 2 | permission is hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
isc | 2 | for any purpose with or without fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd | 2 | for any purpose with or without fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
bsd | 2 | source and binary forms | redistribution and use in source and binary forms(?: with or without modification)?(?: are permitted)?
bsd-2-clause | 2 | redistributions in binary form | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution this software is provided by
bsd-3-clause | 2 | endorse or promote products | neither the names? of (?:[^ ]+ ){1,20}?(?:may|can) be used to endorse or promote products derived from this software
bsd-4-clause | 2 | all advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
zlib | 2 | in no event will the authors | in no event will the authors be held liable for any damages arising from the use of this software
zlib | 2 | must not be misrepresented | the origin of this software must not be misrepresented
zlib | 2 | must not be misrepresented | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
libpng | 2 | png reference library | the png reference library is supplied as is
apache-1.1 | 2 | developed by the apache | this product includes software developed by the apache (?:software foundation|group)
apache-2.0 | 2 | apache org licenses | you may obtain a copy of the license at https? www apache org licenses license 2 0
apache-2.0 | 2 | distributed under the license is | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-2.0 | 2 | each contributor hereby grants to you | subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|except as stated in this section patent) license
gpl-2.0 | 1 | published by the free software | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation (?:either )?version 2
gpl-3.0 | 1 | published by the free software | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation (?:either )?version 3
lgpl-2.0 | 1 | published by the free software | redistribute it and or modify it under the terms of the gnu library general public license as published by the free software foundation (?:either )?version 2
lgpl-2.1 | 1 | published by the free software | redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-3.0 | 1 | published by the free software | redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 3
agpl-3.0 | 1 | published by the free software | redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation (?:either )?version 3
gpl | 2 | freedom to share and change | the licenses for most software are designed to take away your freedom to share and change it
gpl-2.0 | 2 | verbatim copies of the program s source | you may copy and distribute verbatim copies of the program s source code as you receive it in any medium
gpl-2.0 | 2 | thus forming a work based on | you may modify your copy or copies of the program or any portion of it thus forming a work based on the program
gpl-3.0 | 2 | freedom to share and change | the licenses for most software and other practical works are designed to take away your freedom to share and change the works
gpl-3.0 | 2 | convey verbatim copies | you may convey verbatim copies of the program s source code as you receive it in any medium
lgpl-2.1 | 2 | verbatim copies of the library s | you may copy and distribute verbatim copies of the library s complete source code as you receive it in any medium
lgpl-3.0 | 2 | convey a combined work | you may convey a combined work under terms of your choice that taken together effectively do not restrict modification of the portions of the library
agpl-3.0 | 2 | interacting with it remotely | your modified version must prominently offer all users interacting with it remotely through a computer network
gfdl | 2 | functional and useful document | to make a manual textbook or other functional and useful document free in the sense of freedom
gfdl | 2 | with no invariant sections | with no invariant sections no front cover texts and no back cover texts
mpl-1.1 | 2 | mozilla org mpl | you may obtain a copy of the license at https? www mozilla org mpl
mpl-2.0 | 1 | source code form is subject to | this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0
mpl-2.0 | 2 | mozilla org mpl | you can obtain one at https? (?:www )?mozilla org mpl 2 0
mpl-2.0 | 2 | covered software in source code form | all distribution of covered software in source code form including any modifications that you create or to which you contribute must be under the terms of this license
epl-1.0 | 2 | eclipse org legal | https? www eclipse org legal epl v10(?: html)?
epl-2.0 | 2 | eclipse org legal | https? www eclipse org legal epl (?:2 0|v20)(?: html)?
cddl | 2 | opensolaris org os licensing | you can obtain a copy of the license at (?:[^ ]+ ){1,12}?or https? www opensolaris org os licensing
artistic | 2 | semblance of artistic control | the copyright holder maintains some semblance of artistic control over the development of the package
artistic-2.0 | 2 | maintains some artistic control | the copyright holder maintains some artistic control over the development of that package
unlicense | 2 | released into the public domain | this is free and unencumbered software released into the public domain
unlicense | 2 | anyone is free to copy | anyone is free to copy modify publish use compile sell or distribute this software
wtfpl | 2 | what the fuck you want to | you just do what the fuck you want to
postgresql | 2 | without a written agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
python | 2 | psf hereby grants | psf hereby grants licensee a nonexclusive royalty free world ?wide license to reproduce
openssl | 2 | developed by the openssl project | this product includes software developed by the openssl project
php | 2 | includes php software | this product includes php software freely available from
ruby | 2 | place your modifications in the | place your modifications in the public domain or otherwise make them freely available such as by posting said modifications to usenet
vim | 2 | unmodified copies of vim | there are no restrictions on distributing unmodified copies of vim
ofl-1.1 | 2 | font software | permission is hereby granted free of charge to any person obtaining a copy of the font software
ofl-1.1 | 2 | font software | neither the font software nor any of its individual components in original or modified versions may be sold by itself
cc0 | 2 | creativecommons org | creativecommons org publicdomain zero 1 0
cc0 | 2 | affirmer hereby overtly | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
cc-by | 2 | creativecommons org | creativecommons org licenses by [1-4] [05]
cc-by-sa | 2 | creativecommons org | creativecommons org licenses by sa [1-4] [05]
cc-by-nd | 2 | creativecommons org | creativecommons org licenses by nd [1-4] [05]
cc-by-nc | 2 | creativecommons org | creativecommons org licenses by nc [1-4] [05]
cc-by-nc-sa | 2 | creativecommons org | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd | 2 | creativecommons org | creativecommons org licenses by nc nd [1-4] [05]
"""

#: Strength of a sentence by its rank.
SENTENCE_STRENGTH = {1: 0.95, 2: 0.8}

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SPAN = "struct<start:int,upto:int,rank:int,label:string,strength:double>"


def signature_rules() -> list[dict]:
    """Every rule: its keyword, pattern over blank-separated words, rank, label and strength."""
    rules = []
    for line in LICENSES.strip().splitlines():
        label, keyword, name, tag = (part.strip() for part in line.split(" | "))
        for rank, strength, template in TEMPLATES:
            needed = "spdx" if "{tag}" in template else keyword
            pattern = template.format(name=name, tag=tag)
            rules.append({"keyword": needed, "pattern": f"(?<= )(?:{pattern})(?= )", "rank": rank, "label": label, "strength": strength})
    for line in SENTENCES.strip().splitlines():
        label, rank, keyword, sentence = (part.strip() for part in line.split(" | "))
        pattern = f"(?<= )(?:{sentence})(?= )"
        rules.append({"keyword": keyword, "pattern": pattern, "rank": int(rank), "label": label, "strength": SENTENCE_STRENGTH[int(rank)]})
    return rules


def _marks(words: str, pattern: str) -> str:
    """SQL: the first and last word of every match with their positions, marked by control characters."""
    marked = f"split(trim(regexp_replace({words}, {pattern}, '\u0001$0\u0002')), ' ')"
    return f"filter(transform({marked}, (w, i) -> struct(i AS at, w)), x -> startswith(x.w, '\u0001') OR endswith(x.w, '\u0002'))"


def scan_licenses(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, phrases and detections to each row; nothing else changes.

    Words are runs of ASCII letters, digits and non-ASCII characters, lower-cased and
    numbered from 0.  ``phrases`` lists every place (start, label) of a family phrase.
    ``detections`` lists the signature matches (start, upto, rank, label, strength) left
    after suppression, in text order.  Null and empty texts have no words and empty lists.
    """
    by_keyword: dict[str, list[dict]] = {}
    for rule in signature_rules():
        by_keyword.setdefault(rule["keyword"], []).append(rule)
    rules = json.dumps([{"keyword": keyword, "rules": held} for keyword, held in by_keyword.items()])
    listed = "array<struct<keyword:string,rules:array<struct<pattern:string,rank:int,label:string,strength:double>>>>"
    family = f"(?<= )(?:{'|'.join(map(re.escape, FAMILY_PHRASES))})(?= )".replace("\\ ", " ")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " ")), F.lit(" "))
    named = " OR ".join(f"contains(_words, '{phrase}')" for phrase in FAMILY_PHRASES)

    spans = f"""
        flatten(flatten(transform(
            filter(
                flatten(transform(filter(from_json('{_quoted(rules)}', '{listed}'), k -> contains(_words, k.keyword)), k -> k.rules)),
                r -> _words RLIKE r.pattern),
            r -> transform(array({_marks('_words', 'r.pattern')}), m -> zip_with(
                filter(m, x -> startswith(x.w, '\u0001')), filter(m, x -> endswith(x.w, '\u0002')),
                (first, last) -> named_struct('start', first.at, 'upto', -(last.at + 1), 'rank', r.rank, 'label', r.label, 'strength', r.strength))))))
    """
    # Sorted by start, longest first (ends are negated for that).  reach holds, for each rank,
    # how far detections of that or a higher rank extend: one that ends within is suppressed.
    kept = f"""
        aggregate(array_sort(_spans),
            named_struct('reach', array(0, 0, 0, 0), 'kept', cast(array() AS array<{SPAN}>)),
            (a, x) -> named_struct(
                'reach', transform(a.reach, (e, i) -> IF(i >= x.rank, greatest(e, -x.upto), e)),
                'kept', IF(a.reach[x.rank] >= -x.upto, a.kept, concat(a.kept, array(
                    named_struct('start', x.start, 'upto', -x.upto, 'rank', x.rank, 'label', x.label, 'strength', x.strength))))),
            a -> a.kept)
    """
    labels = "map(" + ", ".join(f"'{phrase.split()[0]}', '{label}'" for phrase, label in FAMILY_PHRASES.items()) + ")"
    places = f"""
        transform(filter({_marks('_words', f"'{family}'")}, x -> startswith(x.w, '\u0001')),
            x -> struct(x.at AS start, {labels}[substr(x.w, 2)] AS label))
    """
    blanks = F.length("_words") - F.length(F.replace("_words", F.lit(" "), F.lit("")))
    return (
        rows.drop("n_words", "phrases", "detections")
        .withColumn("_words", words)
        .withColumn("_spans", F.expr(spans))
        .withColumn("n_words", F.when(F.length("_words") > 2, blanks - 1).otherwise(0).cast("long"))
        .withColumn("phrases", _only_if(named, places, "array<struct<start:int,label:string>>"))
        .withColumn("detections", _only_if("size(_spans) > 0", kept, f"array<{SPAN}>"))
        .drop("_words", "_spans")
    )


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _only_if(condition: str, value: str, kind: str) -> Column:
    return F.expr(f"IF({condition}, {value}, cast(array() AS {kind}))")
