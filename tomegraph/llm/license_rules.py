"""Regex rules for license detection.

Patterns match whole words in the normalised text, which is lower-cased, stripped of punctuation and
single-spaced: "GPL-2.0" becomes ``gpl 2 0``. The ``<v>`` macro matches an optional version prefix and
``<license>`` matches either spelling. Every match must contain all of the rule's lower-case keywords.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. A rule without a ``label`` only suppresses overlapping matches."""

    label: str | None
    priority: int
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


# Priority and confidence of each kind of evidence.
_PRIORITY_AND_CONFIDENCE_BY_KIND = {
    "denial": (4, 0.0),
    "wording": (3, 1.0),
    "notice": (3, 0.9),
    "name": (2, 0.7),
    "hint": (1, 0.3),
}

_PATTERN_MACROS = {"<v>": "(?:version |ver |v ?)?", "<license>": "licen[sc]e"}

# Columns: label, kind, keywords, pattern. For matches with the same span and priority, the earlier rule wins.
_SIGNATURES = """
-               denial   not,under             not (?:licen[sc]ed|released|distributed|available) under (?:the |an? |any )?[^ ]+
-               denial   longer,under          no longer (?:licen[sc]ed|released|distributed|available) under (?:the |an? )?[^ ]+
-               denial   not,domain            not (?:in|part of) the public domain
-               denial   incompatible          incompatible with the (?:gnu )?(?:[al]?gpl|mit|bsd|apache)
-               denial   compatible            (?:[al]?gpl|bsd) compatible

mit             notice   mit,under,license     under the mit license
mit             notice   mit,under,licence     under the mit licence
mit             notice   mit,terms             under the terms of the mit <license>
mit             notice   mit,spdx              spdx <license> identifier mit
mit             notice   mit,opensource        opensource org licenses? mit
mit             notice   mit,governed          governed by an? mit style <license>
mit             wording  hereby,obtaining      permission is hereby granted free of charge to any person obtaining a copy
mit             wording  substantial,portions  shall be included in all copies or substantial portions of the software
mit             name     mit,license           mit license
mit             name     mit,licence           mit licence|licence mit
mit             name     mit,licensed          mit licensed|licensed under mit
mit             name     expat                 expat <license>
mit             name     mit,lizenz            unter der mit lizenz
mit             name     mit,licencia          licencia mit
mit-0           notice   mit,attribution       (?:under the )?mit no attribution(?: <license>)?
mit-0           notice   mit,spdx              spdx <license> identifier mit 0
x11             name     x11                   (?:mit )?x11 <license>
x11             wording  consortium            the name of the x consortium shall not be used in advertising
isc             name     isc                   isc <license>
isc             notice   isc,spdx              spdx <license> identifier isc
isc             wording  hereby,fee            distribute this software for any purpose with or without fee is hereby granted
ncsa            name     ncsa                  (?:university of illinois )?ncsa (?:open source )?<license>
hpnd            name     historical            historical permission notice and disclaimer
curl            name     curl                  curl <license>
icu             name     icu                   icu <license>
json            wording  evil                  the software shall be used for good not evil

apache-2        notice   apache,license        apache license version 2
apache-2        notice   apache                apache (?:software )?<license> <v>2(?: 0)?
apache-2        notice   apache                apache <v>2(?: 0)? licen[sc]ed?
apache-2        notice   apache,licenses       apache org licenses license 2 0
apache-2        notice   apache,spdx           spdx <license> identifier apache 2 0
apache-2        notice   apache,asf            licensed to the apache software foundation asf under one or more
apache-2        notice   apache,lizenz         apache lizenz <v>2(?: 0)?
apache-2        notice   apache                licenc(?:e|ia) apache <v>2(?: 0)?
apache-2-llvm   notice   apache,llvm           apache (?:<license> )?<v>2 0 with llvm exceptions?
apache-1.1      notice   apache                apache (?:software )?<license> <v>1 1
apache-1        notice   apache                apache (?:software )?<license> <v>1 0
apache          name     apache                apache (?:software )?<license>

bsd             name     bsd                   bsd (?:style |like )?licen[sc]ed?
bsd             wording  redistribution,forms  redistribution and use in source and binary forms with or without modification
bsd-0           notice   bsd,clause            (?:zero clause bsd|bsd zero clause)(?: <license>)?
bsd-0           name     0bsd                  0bsd
bsd-2           notice   bsd,clause            bsd (?:2|two) clause(?: <license>)?
bsd-2           notice   bsd,clause            (?:2|two) clause bsd(?: <license>)?
bsd-2           notice   bsd,simplified        simplified bsd <license>
bsd-2           name     freebsd               freebsd <license>
bsd-2-patent    notice   bsd,patent            bsd (?:2|two) clause (?:plus )?patent(?: <license>)?
bsd-3           notice   bsd,clause            bsd (?:3|three) clause(?: <license>)?
bsd-3           notice   bsd,clause            (?:3|three) clause bsd(?: <license>)?
bsd-3           notice   bsd                   (?:new|modified|revised) bsd <license>
bsd-3           wording  neither,endorse       neither the names? of (?:[^ ]+ ){1,16}may be used to endorse or promote
bsd-3-clear     notice   bsd,clear             clear bsd <license>|bsd 3 clause clear
bsd-4           notice   bsd,clause            (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: <license>)?
bsd-4           notice   bsd,original          original bsd <license>
bsd-4           wording  advertising           all advertising materials mentioning features or use of this software

gpl-3           notice   general,public        (?:gnu )?general public <license> (?:gpl )?<v>3(?: 0)?
gpl-3           notice   general,foundation    gnu general public <license> as published by the free software foundation (?:either )?version 3
gpl-3           notice   general,version       version 3 of the gnu general public <license>
gpl-3           notice   gpl                   (?:gnu )?gpl <v>3(?: 0)?
gpl-3           notice   gplv3                 (?:gnu )?gplv3
gpl-3           notice   gpl3                  (?:gnu )?gpl3
gpl-2           notice   general,public        (?:gnu )?general public <license> (?:gpl )?<v>2(?: 0)?
gpl-2           notice   general,foundation    gnu general public <license> as published by the free software foundation (?:either )?version 2
gpl-2           notice   general,version       version 2 of the gnu general public <license>
gpl-2           notice   gpl                   (?:gnu )?gpl <v>2(?: 0)?
gpl-2           notice   gplv2                 (?:gnu )?gplv2
gpl-2           notice   gpl2                  (?:gnu )?gpl2
gpl-2-classpath notice   classpath             (?:gnu )?gpl(?:v2| <v>2(?: 0)?) with (?:the )?classpath exception
gpl-1           notice   general,public        (?:gnu )?general public <license> <v>1(?: 0)?
gpl-1           notice   gpl                   (?:gnu )?gpl <v>1 0
gpl             name     general,public        (?:gnu )?general public <license>
gpl             name     gpl                   gnu gpl|gpl licen[sc]ed?|under (?:the )?gpl
gpl             name     gnu,licenses          gnu org licenses gpl
gpl             name     gnu,publique          licence publique générale gnu
gpl             name     gnu,licencia          licencia pública general (?:de )?gnu
lgpl-3          notice   lesser                (?:gnu )?lesser general public <license> (?:lgpl )?<v>3(?: 0)?
lgpl-3          notice   lesser,foundation     lesser general public <license> as published by the free software foundation (?:either )?version 3
lgpl-3          notice   lgpl                  (?:gnu )?lgpl <v>3(?: 0)?
lgpl-3          notice   lgplv3                (?:gnu )?lgplv3
lgpl-2.1        notice   lesser                (?:gnu )?lesser general public <license> (?:lgpl )?<v>2 1
lgpl-2.1        notice   lesser,foundation     lesser general public <license> as published by the free software foundation (?:either )?version 2 1
lgpl-2.1        notice   lgpl                  (?:gnu )?lgpl <v>2 1
lgpl-2.1        notice   lgplv2                (?:gnu )?lgplv2 1
lgpl-2          notice   general,public        (?:gnu )?(?:library|lesser) general public <license> <v>2(?: 0)?
lgpl-2          notice   lgpl                  (?:gnu )?lgpl <v>2(?: 0)?
lgpl-2          notice   lgplv2                (?:gnu )?lgplv2
lgpl            name     general,public        (?:gnu )?(?:lesser|library) general public <license>
lgpl            name     lgpl                  (?:gnu )?lgpl
agpl-3          notice   affero                (?:gnu )?affero general public <license> (?:agpl )?<v>3(?: 0)?
agpl-3          notice   affero,foundation     affero general public <license> as published by the free software foundation (?:either )?version 3
agpl-3          notice   affero,gpl            (?:gnu )?affero gpl <v>3(?: 0)?
agpl-3          notice   agpl                  (?:gnu )?agpl <v>3(?: 0)?
agpl-3          notice   agplv3                (?:gnu )?agplv3
agpl-1          notice   affero                affero general public <license> <v>1(?: 0)?
agpl            name     affero                (?:gnu )?affero (?:general public <license>|gpl(?: <license>)?)
agpl            name     agpl                  (?:gnu )?agpl
gfdl-1.3        notice   documentation         (?:gnu )?free documentation <license> <v>1 3
gfdl-1.3        notice   gfdl                  gfdl <v>1 3
gfdl-1.2        notice   documentation         (?:gnu )?free documentation <license> <v>1 2
gfdl-1.2        notice   gfdl                  gfdl <v>1 2
gfdl-1.1        notice   documentation         (?:gnu )?free documentation <license> <v>1 1
gfdl            name     documentation         (?:gnu )?free documentation <license>
gfdl            name     gfdl                  gfdl
gfdl            name     gnu,dokumentation     gnu lizenz für freie dokumentation
gfdl            wording  invariant             with no invariant sections (?:with )?no front cover texts

mpl-2           notice   mozilla               mozilla public <license> (?:mpl )?<v>2(?: 0)?
mpl-2           notice   mpl                   mpl <v>2 0
mpl-2           notice   mplv2                 mplv2
mpl-2           wording  mpl,distributed       if a copy of the mpl was not distributed with this file
mpl-1.1         notice   mozilla               mozilla public <license> <v>1 1
mpl-1.1         notice   mpl                   mpl <v>1 1
mpl             name     mozilla               mozilla public <license>
npl             name     netscape              netscape public <license>
epl-2           notice   eclipse               eclipse public <license> <v>2(?: 0)?
epl-2           notice   epl                   epl <v>2 0
epl-1           notice   eclipse               eclipse public <license> <v>1(?: 0)?
epl-1           notice   epl                   epl (?:<v>1 0|v10)
epl             name     eclipse               eclipse public <license>
edl             name     eclipse               eclipse distribution <license>
cpl             name     common,public         common public <license>
cpal            name     common,attribution    common public attribution <license>
ipl             name     ibm                   ibm public <license>
cddl            name     development           common development and distribution <license>
cddl            name     cddl                  cddl (?:1 [01]|<license>)
eupl-1.2        notice   european              european union public <license> (?:eupl )?<v>1 2
eupl-1.2        notice   eupl                  eupl <v>1 2
eupl-1.1        notice   eupl                  eupl <v>1 1
eupl            name     european              european union public <license>
eupl            name     eupl                  under the eupl
cecill          name     cecill                cecill(?: <license>)?
cecill-b        name     cecill                cecill b
cecill-c        name     cecill                cecill c
osl-3           notice   open,software         open software <license> <v>3 0
osl-3           notice   osl                   osl 3 0
osl             name     open,software         open software <license>
afl-3           notice   academic              academic free <license> <v>3 0
afl             name     academic              academic free <license>
ms-pl           name     microsoft             microsoft public <license>
ms-rl           name     microsoft             microsoft reciprocal <license>
apsl            name     apple                 apple public source <license>
qpl             name     q,public              q public <license>
rpl             name     reciprocal            reciprocal public <license>
sleepycat       name     sleepycat             sleepycat (?:public )?<license>
lppl            name     latex                 latex project public <license>
lppl            name     lppl                  lppl <v>1 3c?

artistic-2      notice   artistic              artistic <license> <v>2(?: 0)?
artistic-1      notice   artistic              artistic <license> <v>1(?: 0)?
artistic        name     artistic,under        under the (?:terms of the )?(?:perl )?artistic <license>
perl            wording  perl,itself           under the same terms as perl (?:5 )?itself
psf             name     python                python software foundation <license>
psf             name     psf                   psf <license>
php             name     php                   php <license> <v>3(?: 01?)?
ruby            name     ruby                  under (?:the )?ruby (?:s )?<license>
postgresql      name     postgresql            postgresql <license>
openssl         name     openssl               openssl <license>
openssl         wording  openssl,toolkit       developed by the openssl project for use in the openssl toolkit
openldap        name     openldap              openldap public <license>
zlib            name     zlib                  zlib (?:libpng )?<license>
zlib            wording  misrepresented        the origin of this software must not be misrepresented
bsl-1           name     boost                 boost software <license>
bsl-1           notice   boost,txt             boost org license 1 0 txt
zpl             name     zope                  zope public <license>
upl             name     permissive            universal permissive <license>
ecl-2           name     educational           educational community <license>
blue-oak        name     oak                   blue oak model <license>
mulan           name     mulan                 mulan (?:psl|permissive software <license>)
w3c             name     w3c                   w3c (?:software|document) (?:and document )?(?:notice and )?<license>
unicode         name     unicode               unicode (?:inc )?<license>
vim             name     vim                   vim <license>
nasa            name     nasa                  nasa open source agreement
ofl-1.1         notice   font                  (?:sil )?open font <license> <v>1 1
ofl-1.1         notice   ofl                   ofl <v>1 1
ofl             name     font                  (?:sil )?open font <license>
ubuntu-font     name     ubuntu                ubuntu font <license>
wtfpl           name     wtfpl                 wtfpl
beerware        name     beerware              beerware
beerware        wording  beer                  you can buy me a beer in return
unlicense       name     unlicense             the unlicense|unlicense org
unlicense       wording  unencumbered          free and unencumbered software released into the public domain

cc-by-nc        name     cc,nc                 cc by nc
cc-by-nc-sa     name     cc,nc,sa              cc by nc sa
cc-by-nc-nd     name     cc,nc                 cc by nc nd
cc-by-sa        name     cc,sa                 cc by sa
cc-by-nd        name     cc                    cc by nd
cc-by           name     cc                    cc by (?:[1-4] [05]|licen[sc]ed?)|under (?:an? |the )?cc by(?! (?:nc|nd|sa)(?![^ ]))
cc-by           notice   commons,attribution   creative commons attribution
cc-by-sa        notice   attribution           (?:creative commons )?attribution share ?alike
cc-by-nd        notice   attribution           (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-nc        notice   attribution           (?:creative commons )?attribution non ?commercial
cc-by-nc-sa     notice   attribution           (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd     notice   attribution           (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by           notice   creativecommons       creativecommons org licenses by
cc-by-sa        notice   creativecommons       creativecommons org licenses by sa
cc-by-nd        notice   creativecommons       creativecommons org licenses by nd
cc-by-nc        notice   creativecommons       creativecommons org licenses by nc
cc-by-nc-sa     notice   creativecommons       creativecommons org licenses by nc sa
cc-by-nc-nd     notice   creativecommons       creativecommons org licenses by nc nd
cc-by           notice   namensnennung         creative commons namensnennung
cc-by-sa        notice   namensnennung         (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc        notice   namensnennung         (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nd        notice   namensnennung         (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-sa        notice   attribution,partage   (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc        notice   commerciale           (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nd        notice   attribution           (?:creative commons )?attribution pas de modification
cc-by           notice   creative,commons      creative commons (?:atribución|reconocimiento)
cc-by-sa        notice   creative,commons      creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by-nc        notice   creative,commons      creative commons (?:atribución|reconocimiento) no ?comercial
cc0             name     cc0                   cc0(?: 1 0)?
cc0             notice   creative,commons      creative commons (?:zero|cc0)
cc0             notice   publicdomain          creativecommons org publicdomain zero
cc0             notice   cc0,dedication        cc0 (?:1 0 )?(?:universal )?public domain dedication
cc              hint     creative,commons      creative commons(?: licen[sc]ed?)?

odbl            name     database              open database <license>
odbl            name     odbl                  odbl
odc-by          name     commons,attribution   open data commons attribution <license>
odc-by          name     odc                   odc by
pddl            notice   dedication            public domain dedication and <license>
cdla-permissive name     permissive            (?:cdla|community data <license> agreement) permissive
cdla-sharing    name     sharing               (?:cdla|community data <license> agreement) sharing
ogl-government  name     government            open government <license>
etalab          name     ouverte               licence ouverte
dl-de           name     datenlizenz           datenlizenz deutschland
ogl-game        name     game,open             open game <license>
ogl-game        wording  game,designated       (?:is|are) designated (?:as )?open game content
free-art        name     art                   free art <license>|licence art libre
opl             name     publication           open publication <license>
public-domain   name     domain                (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain   name     domain                (?:work|file|image|text|software|code) is in the public domain
public-domain   notice   domain,mark           public domain mark 1 0
public-domain   name     gemeinfrei            ist gemeinfrei
gutenberg       name     gutenberg             project gutenberg (?:tm )?<license>

busl            name     business              business source <license>
sspl            name     server                server side public <license>
sspl            name     sspl                  sspl <v>1(?: 0)?
elastic         name     elastic               elastic <license>
fsl             name     functional            functional source <license>
commons-clause  name     commons,clause        commons clause
polyform        name     polyform              polyform (?:noncommercial|shield|strict|small business|free trial)
hippocratic     name     hippocratic           hippocratic <license>
openrail        name     openrail              openrail(?: m)?
proprietary     name     confidential          proprietary and confidential|confidential and proprietary
proprietary     name     agreement,user        end user <license> agreement
proprietary     wording  prohibited            unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){0,8}is (?:strictly )?prohibited
proprietary     wording  reproduced            no part of this (?:publication|book|work|document) may be reproduced
reserved        hint     reserved              all rights reserved
reserved        hint     vorbehalten           alle rechte vorbehalten
reserved        hint     droits                tous droits réservés
reserved        hint     reservados            todos los derechos reservados
unspecified     hint     under                 licen[sc]ed under (?:the |an? )?(?:terms of (?:the )?)?[^ ]+
unspecified     hint     spdx                  spdx <license> identifier [^ ]+
"""


def parse_rules(table: str) -> tuple[LicenseRule, ...]:
    """Parse one rule per line: label (``-`` for none), kind, comma-separated keywords and pattern."""
    rules = []
    for line in filter(str.strip, table.splitlines()):
        label, kind, keywords, pattern = line.strip().split(maxsplit=3)
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        rules.append(
            LicenseRule(
                None if label == "-" else label,
                *_PRIORITY_AND_CONFIDENCE_BY_KIND[kind],
                tuple(keywords.split(",")),
                pattern,
            )
        )
    return tuple(rules)


RULES = parse_rules(_SIGNATURES)
