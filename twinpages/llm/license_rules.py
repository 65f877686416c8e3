"""Signature rules for software and content licences.

Patterns are regular expressions over a text's words: lower case, one space
between words, no punctuation, so "Apache-2.0" reads ``apache 2 0``. A rule is
tried only on texts that have all its keywords, so each alternative of its
pattern must contain them all.
"""

from __future__ import annotations

from dataclasses import dataclass

#: label; keywords; pattern of the licence's name; SPDX identifier as words (none: ``-``)
NAMES = r"""
mit; mit license; mit (?:style |x11 )?licen[sc]e; mit
mit; expat license; expat licen[sc]e; -
x11; x11 license; x11 licen[sc]e; x11
mit-0; mit attribution; mit no attribution(?: licen[sc]e)?; mit 0
isc; isc license; (?:the )?isc licen[sc]e; isc
zlib; zlib license; zlib(?: libpng)? licen[sc]e; zlib
bsl-1.0; boost license; boost software licen[sc]e(?: version)?(?: 1 0)?; bsl 1 0
unlicense; unlicense; (?:the )?unlicense; unlicense
wtfpl; wtfpl; wtfpl(?: version 2)?; wtfpl
0bsd; bsd zero; (?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?; 0bsd
bsd; bsd license; bsd(?: style| type)? licen[sc]e; -
bsd-2-clause; bsd; (?:2|two) clause bsd|(?:simplified|freebsd) bsd licen[sc]e|bsd 2 clause(?: licen[sc]e)?; bsd 2 clause
bsd-3-clause; bsd; (?:3|three) clause bsd|(?:new|modified|revised) bsd licen[sc]e|bsd 3 clause(?: licen[sc]e)?; bsd 3 clause
bsd-4-clause; bsd; (?:4|four) clause bsd|original bsd licen[sc]e|bsd 4 clause(?: licen[sc]e)?; bsd 4 clause
apache; apache license; apache(?: software)? licen[sc]e; -
apache-1.1; apache license; apache(?: software)? licen[sc]e(?: version)? 1 1; apache 1 1
apache-2.0; apache; apache(?: software)? licen[sc]e(?: version| v)? ?2(?: 0)?|apache licen[sc]e v2(?: 0)?; apache 2 0
gpl; gpl; (?:gnu )?gpl; -
gpl; general public license; (?:gnu )?general public licen[sc]e; -
gpl-1.0; general public license; (?:gnu )?general public licen[sc]e version 1; gpl 1 0
gpl-2.0; general public license; (?:gnu )?general public licen[sc]e (?:version 2|v2)(?: 0)?; gpl 2 0
gpl-2.0; gplv2; gplv2; gpl 2 0 only
gpl-2.0-or-later; general public license later; (?:gnu )?general public licen[sc]e.{1,90}? version 2 of the licen[sc]e or at your option any later version; gpl 2 0 or later
gpl-3.0; general public license; (?:gnu )?general public licen[sc]e (?:version 3|v3)(?: 0)?; gpl 3 0
gpl-3.0; gplv3; gplv3; gpl 3 0 only
gpl-3.0-or-later; general public license later; (?:gnu )?general public licen[sc]e.{1,90}? version 3 of the licen[sc]e or at your option any later version; gpl 3 0 or later
lgpl; lgpl; (?:gnu )?lgpl; -
lgpl; lesser general public license; (?:gnu )?lesser general public licen[sc]e; -
lgpl; library general public license; (?:gnu )?library general public licen[sc]e; -
lgpl-2.1; lesser general public license; (?:gnu )?lesser general public licen[sc]e version 2 1; lgpl 2 1
lgpl-3.0; lesser general public license; (?:gnu )?lesser general public licen[sc]e version 3(?: 0)?; lgpl 3 0
agpl; agpl; (?:gnu )?agpl; -
agpl; affero general public license; (?:gnu )?affero general public licen[sc]e; -
agpl-3.0; affero general public license; (?:gnu )?affero general public licen[sc]e version 3(?: 0)?; agpl 3 0
gfdl; free documentation license; (?:gnu )?free documentation licen[sc]e; gfdl
gfdl-1.3; free documentation license; (?:gnu )?free documentation licen[sc]e version 1 3; gfdl 1 3
mpl; mozilla license; mozilla public licen[sc]e; -
mpl-1.1; mozilla license; mozilla public licen[sc]e(?: version)? 1 1; mpl 1 1
mpl-2.0; mozilla license; mozilla public licen[sc]e(?: version| v)? 2 0; mpl 2 0
epl; eclipse license; eclipse public licen[sc]e; -
epl-1.0; eclipse license; eclipse public licen[sc]e(?: version| v)? 1 0; epl 1 0
epl-2.0; eclipse license; eclipse public licen[sc]e(?: version| v)? 2 0; epl 2 0
edl-1.0; eclipse license; eclipse distribution licen[sc]e(?: version)?(?: 1 0)?; -
cddl-1.0; common development license; common development and distribution licen[sc]e(?: version 1 0)?; cddl 1 0
cpl-1.0; common public license; common public licen[sc]e(?: version)?(?: 1 0)?; cpl 1 0
eupl-1.2; european license; european union public licen[sc]e(?: version)?(?: 1 2)?; eupl 1 2
artistic-1.0; artistic license; artistic licen[sc]e(?: 1 0)?; artistic 1 0
artistic-2.0; artistic license; artistic licen[sc]e(?: version)? 2 0; artistic 2 0
psf-2.0; python license; python(?: software foundation)? licen[sc]e(?: version 2)?; psf 2 0
php-3.01; php license; php licen[sc]e(?: version)?(?: 3 01)?; php 3 01
ruby; ruby license; ruby licen[sc]e; ruby
openssl; openssl license; openssl licen[sc]e; openssl
curl; curl license; curl licen[sc]e; curl
ncsa; ncsa license; (?:university of illinois )?ncsa open source licen[sc]e; ncsa
postgresql; postgresql license; postgresql licen[sc]e; postgresql
ofl-1.1; font license; (?:sil )?open font licen[sc]e(?: version)?(?: 1 1)?; ofl 1 1
ms-pl; microsoft license; microsoft public licen[sc]e; ms pl
ms-rl; microsoft license; microsoft reciprocal licen[sc]e; ms rl
osl-3.0; open software license; open software licen[sc]e(?: version)?(?: 3 0)?; osl 3 0
afl-3.0; academic license; academic free licen[sc]e(?: version)?(?: 3 0)?; afl 3 0
upl-1.0; universal license; universal permissive licen[sc]e(?: version)?(?: 1 0)?; upl 1 0
mulanpsl-2.0; mulan license; mulan permissive software licen[sc]e(?: version| v)?(?: 2)?; mulanpsl 2 0
busl-1.1; business license; business source licen[sc]e(?: version)?(?: 1 1)?; busl 1 1
sspl-1.0; server license; server side public licen[sc]e(?: version| v)?(?: 1)?; sspl 1 0
elastic-2.0; elastic license; elastic licen[sc]e(?: version)?(?: 2 0)?; elastic 2 0
odbl-1.0; database license; open database licen[sc]e(?: version| v)?(?: 1 0)?; odbl 1 0
odc-by-1.0; data attribution license; open data commons attribution licen[sc]e(?: v)?(?: 1 0)?; odc by 1 0
pddl-1.0; domain dedication license; public domain dedication and licen[sc]e; pddl 1 0
cc0-1.0; cc0; cc0(?: 1 0)?(?: universal)?; cc0 1 0
cc0-1.0; creative commons zero; creative commons zero(?: v)?(?: 1 0)?; -
cc; creative commons; creative commons(?: public)?(?: licen[sc]e)?; -
openrail; openrail; (?:creativeml |bigscience )?openrail(?: m)?(?: licen[sc]e)?; openrail
openrail; open rail; (?:creativeml |bigscience )?open rail(?: m)?(?: licen[sc]e)?; -
llama; llama license; llama(?: \d)?(?: \d)? community licen[sc]e(?: agreement)?; -
"""

#: Creative Commons terms: SPDX part; pattern of the words after "creative commons"
COMMONS_TERMS = r"""
by; attribution
by-sa; attribution share ?alike
by-nd; attribution no ?deriv(?:s|atives|ative works)?
by-nc; attribution non ?commercial
by-nc-sa; attribution non ?commercial share ?alike
by-nc-nd; attribution non ?commercial no ?deriv(?:s|atives|ative works)?
"""
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: label; keywords; pattern of a sentence from the licence or its notice
NOTICES = r"""
mit; permission granted charge; permission is hereby granted free of charge to any person obtaining a copy
mit; released mit; released under the mit licen[sc]e
isc; permission purpose fee; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd; redistributions retain; redistributions of source code must retain the above copyright notice
bsd-3-clause; endorse promote; may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause; advertising acknowledgement; all advertising materials mentioning features or use of this software must display the following acknowledgement
apache-2.0; licensed apache; licen[sc]ed under the apache licen[sc]e version 2 0
apache-2.0; apache licenses; (?:http|https) www apache org licenses license 2 0(?: txt| html)?
gpl; free software redistribute; this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e
gpl; gnu licenses; (?:http|https) www gnu org licenses(?: gpl)?(?: \d \d)?(?: txt| html)?
gpl-3.0; licensed general public; licen[sc]ed under the gnu general public licen[sc]e version 3
lgpl; library redistribute; this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e
mpl-2.0; source subject mozilla; this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0
epl-2.0; accompanying eclipse; this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e
zlib; altered source plainly; altered source versions must be plainly marked as such
zlib; express implied warranty; this software is provided as is without any express or implied warranty in no event will the authors be held liable
bsl-1.0; boost accompanying; distributed under the boost software licen[sc]e version 1 0 see accompanying file
unlicense; unencumbered; this is free and unencumbered software released into the public domain
wtfpl; fuck public; do what the fuck you want to public licen[sc]e
public-domain; public domain; (?:released|placed|dedicated|is) (?:in|into|to) the public domain
cc0-1.0; waived copyright; has waived all copyright and related or neighboring rights
ofl-1.1; font licensed; this font software is licen[sc]ed under the sil open font licen[sc]e
proprietary; rights reserved; all rights reserved
proprietary; confidential proprietary; (?:confidential and proprietary|proprietary and confidential)
proprietary; unauthorized copying; unauthorized copying of this (?:file|software|document)(?: via any medium)? is strictly prohibited
proprietary; part reproduced; no part of this (?:publication|book|work|document) may be reproduced
non-commercial; noncommercial; for noncommercial use only
non-commercial; commercial; for non commercial use only|not for commercial use
non-commercial; research purposes; for research purposes only
"""

#: label; keywords; words of a clause that this licence has and others lack
CLAUSES = """
mit; sublicense furnished; publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so
mit; substantial portions; this permission notice shall be included in all copies or substantial portions of the software
mit; noninfringement merchantability; warranties of merchantability fitness for a particular purpose and noninfringement
x11; consortium advertising; the name of the x consortium shall not be used in advertising or otherwise to promote the sale
isc; disclaims regard; the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness
0bsd; distribute fee; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
bsd; redistributions binary reproduce; redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd; redistribution modification permitted; redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd; substitute procurement; procurement of substitute goods or services loss of use data or profits or business interruption
bsd-3-clause; neither endorse; neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
bsd-3-clause; university endorse; neither the name of the university nor the names of its contributors may be used to endorse or promote
bsd-4-clause; acknowledgement developed; must display the following acknowledgement this product includes software developed by
apache-1.1; documentation acknowledgment; the end user documentation included with the redistribution if any must include the following acknowledgment
apache-2.0; compliance obtain; you may not use this file except in compliance with the license you may obtain a copy of the license at
apache-2.0; governing limitations; see the license for the specific language governing permissions and limitations under the license
apache-2.0; agreed writing; unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-2.0; attribution notices derivative; you must retain in the source form of any derivative works that you distribute all copyright patent trademark and attribution notices
apache-2.0; prominent stating; you must cause any modified files to carry prominent notices stating that you changed the files
apache-2.0; perpetual irrevocable reproduce; each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce
gpl; verbatim permitted changing; everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed
gpl; freedom share; the licenses for most software are designed to take away your freedom to share and change it
gpl; hope useful; this program is distributed in the hope that it will be useful but without any warranty
gpl; received program; you should have received a copy of the gnu general public license along with this program
gpl-2.0; franklin boston; write to the free software foundation inc 51 franklin street fifth floor boston
gpl-2.0; interactively commands; if the modified program normally reads commands interactively when run you must cause it
gpl-2.0; derived charge; that in whole or in part contains or is derived from the program or any part thereof to be licensed as a whole at no charge
gpl-3.0; copyleft works; the gnu general public license is a free copyleft license for software and other kinds of works
gpl-3.0; convey propagate; you may make run and propagate covered works that you do not convey without conditions
gpl-3.0; technological covered; no covered work shall be deemed part of an effective technological measure
gpl-3.0; installation authorization; installation information for a user product means any methods procedures authorization keys or other information
lgpl; hope library; this library is distributed in the hope that it will be useful but without any warranty
lgpl-2.1; designated libraries; this license the lesser general public license applies to some specially designated software packages typically libraries
lgpl-2.1; linking executable; linking a work that uses the library with the library creates an executable that is a derivative of the library
lgpl-3.0; combined linking; a combined work is a work produced by combining or linking an application with the library
agpl-3.0; interacting remotely; must prominently offer all users interacting with it remotely through a computer network
agpl-3.0; cooperation community; specifically designed to ensure cooperation with the community in the case of network server software
gfdl; invariant cover; with no invariant sections no front cover texts and no back cover texts
gfdl; manual textbook; the purpose of this license is to make a manual textbook or other functional and useful document free
mpl-1.1; contents mozilla; the contents of this file are subject to the mozilla public license version 1 1
mpl-1.1; original developer; the initial developer of the original code is
mpl-2.0; incompatible secondary; this source code form is incompatible with secondary licenses
mpl-2.0; file mpl; if a copy of the mpl was not distributed with this file you can obtain one at
epl-1.0; recipient acceptance; any use reproduction or distribution of the program constitutes recipient s acceptance of this agreement
epl-2.0; secondary conditions; this source code may also be made available under the following secondary licenses when the conditions
cddl-1.0; covered executable; any covered software that you distribute or otherwise make available in executable form must also be made available in source code form
eupl-1.2; eupl licensed; licensed under the eupl
artistic-1.0; artistic semblance; the copyright holder maintains some semblance of artistic control over the development of the package
artistic-2.0; arbitrary package; you are always permitted to make arbitrary fee based or free distribution of the package
psf-2.0; psf licensee; psf hereby grants licensee a nonexclusive royalty free world wide license
psf-2.0; python summary; a brief summary of the changes made to python
php-3.01; php freely; this product includes php software freely available from
openssl; openssl toolkit; this product includes software developed by the openssl project for use in the openssl toolkit
openssl; cryptographic young; this product includes cryptographic software written by eric young
zlib; misrepresented origin; the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib; alter redistribute; permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely
bsl-1.0; accompanying organization; any person or organization obtaining a copy of the software and accompanying documentation covered by this license
unlicense; detriment heirs; we make this dedication for the benefit of the public at large and to the detriment of our heirs and successors
unlicense; anyone compile; anyone is free to copy modify publish use compile sell or distribute this software
ncsa; redistributions disclaimers; redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers
postgresql; documentation agreement; permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
ofl-1.1; reserved font; no modified version of the font software may use the reserved font name
ofl-1.1; sold itself font; neither the font software nor any of its individual components in original or modified versions may be sold by itself
ofl-1.1; worldwide collaborative; to stimulate worldwide development of collaborative font projects
ms-pl; patent contributor software; if you bring a patent claim against any contributor over patents that you claim are infringed by the software
ms-rl; recipients file; for any file you distribute that contains code from the software in source code or binary format you must provide recipients the source code to that file
osl-3.0; external deployment; the term external deployment means the use distribution or communication of the original work
afl-3.0; academic licensed; licensed under the academic free license version 3 0
upl-1.0; larger works; the larger works to which the software is contributed by such licensors
busl-1.1; redistribute production; the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
busl-1.1; additional grant; the licensor may make an additional use grant above permitting limited production use
sspl-1.0; service functionality; if you make the functionality of the program or a modified version available to third parties as a service
elastic-2.0; hosted managed; you may not provide the software to third parties as a hosted or managed service
elastic-2.0; circumvent key; you may not move change disable or circumvent the license key functionality in the software
commons-clause; commons condition; the license granted to you under the license does not include and the license does not grant to you the right to sell the software subject to the commons clause condition
odbl-1.0; contains database; contains information from a database which is made available here under the open database license
odbl-1.0; openstreetmap contributors; openstreetmap contributors
odc-by-1.0; contains attribution; contains information from a database which is made available under the odc attribution license
pddl-1.0; rightsholder dedicates; the rightsholder permanently and irrevocably dedicates the work to the public domain
cc0-1.0; affirmer waives; affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
cc0-1.0; extent associated; to the extent possible under law the person who associated cc0 with this work
cc-by; appropriate indicate; you must give appropriate credit provide a link to the license and indicate if changes were made
cc-by-sa; remix contributions; if you remix transform or build upon the material you must distribute your contributions under the same license as the original
cc-by-nd; remix distribute; if you remix transform or build upon the material you may not distribute the modified material
cc-by-nc; commercial purposes material; you may not use the material for commercial purposes
cc-by-sa; commons additional; text is available under the creative commons attribution share alike license additional terms may apply
openrail; restrictions referenced; use based restrictions as referenced in
openrail; harming minors; for the purpose of exploiting harming or attempting to exploit or harm minors in any way
llama; monthly active; greater than 700 million monthly active users in the preceding calendar month
llama; built llama; prominently display built with llama
gemma; gemma terms; gemma is provided under and subject to the gemma terms of use
crown; crown copyright; crown copyright
ogl-3.0; sector government; contains public sector information licensed under the open government licence v3 0
us-government; employees duties; is a work of the united states government prepared by its employees as part of their official duties
public-domain; ebook restrictions; this ebook is for the use of anyone anywhere at no cost and with almost no restrictions whatsoever
public-domain; expired copyright; in the public domain because its copyright has expired
proprietary; trade secrets; contains trade secrets and confidential information
proprietary; reverse engineer; you may not reverse engineer decompile or disassemble
proprietary; retrieval photocopying; stored in a retrieval system or transmitted in any form or by any means electronic mechanical photocopying
proprietary; rewritten redistributed; this material may not be published broadcast rewritten or redistributed
proprietary; express consent; may not be reproduced without the express written consent
proprietary; licensed sold; this software is licensed not sold
proprietary; redistribution prohibited; redistribution is strictly prohibited
non-commercial; personal commercial; for personal non commercial use only
non-commercial; academic educational; for academic and educational use only
non-commercial; evaluation internal; for internal evaluation purposes only
"""


@dataclass(frozen=True)
class Rule:
    """A signature; of overlapping finds the one with the higher priority stands."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def _table(text: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split("; ")] for line in text.strip().splitlines()]


def all_rules() -> list[Rule]:
    """Notices and clauses, SPDX tags, links and names, in this order of priority."""
    rules = [Rule(label, tuple(keywords.split()), pattern, 40, 0.95) for label, keywords, pattern in _table(NOTICES) + _table(CLAUSES)]
    for label, keywords, pattern, spdx in _table(NAMES):
        versioned = any(c.isdigit() for c in label)
        rules.append(Rule(label, tuple(keywords.split()), pattern, 20 if versioned else 10, 0.8 if versioned else 0.6))
        if spdx != "-":
            rules.append(Rule(label, ("spdx", "identifier"), f"spdx license identifier {spdx}", 30, 1.0))
            rules.append(Rule(label, ("opensource", "org"), f"opensource org licenses? {spdx}", 30, 0.9))
    for terms, words in _table(COMMONS_TERMS):
        short = terms.replace("-", " ")
        rules.append(Rule(f"cc-{terms}", ("creative", "commons"), f"creative commons {words}", 15, 0.8))
        rules.append(Rule(f"cc-{terms}", ("cc",), f"cc {short}", 15, 0.8))
        for version in COMMONS_VERSIONS:
            number = version.replace(".", " ")
            label = f"cc-{terms}-{version}"
            rules.append(Rule(label, ("creative", "commons"), f"creative commons {words} {number}(?: international| unported| generic)?(?: licen[sc]e)?", 20, 0.9))
            rules.append(Rule(label, ("cc",), f"(?:licen[sc]ed under )?cc {short} {number}", 20, 0.9))
            rules.append(Rule(label, ("creativecommons",), f"creativecommons org licenses {short} {number}", 30, 1.0))
    return rules
