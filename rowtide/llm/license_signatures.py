"""Hand-written signatures for detecting license statements, in priority order."""

from typing import NamedTuple

from rowtide.llm.words import PUNCTUATION_AND_WHITESPACE

WORD_CHARACTER = f"[^{PUNCTUATION_AND_WHITESPACE}]"
BASE_LABELS = ("cc-by", "gpl", "reserved")

# Macros for regex fragments shared by multiple patterns.
_PATTERN_MACROS = {
    "<GPL>": "(?:gnu )?general public <L>",
    "<LGPL>": "(?:gnu )?(?:lesser|library) general public <L>",
    "<AGPL>": "(?:gnu )?affero general public <L>",
    "<GFDL>": "(?:gnu )?free documentation <L>",
    "<FSF>": "as published by the free software foundation",
    "<LATER>": "(?:of the <L> )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "<CC>": "creative commons attribution",
    "<CC_URL>": "creativecommons org licenses",
    "<NC>": "non(?: )?commercial",
    "<ND>": "no(?: )?deriv(?:s|atives|ative works)",
    "<SA>": "share(?: )?alike",
    "<SPDX>": "spdx <L> identifier",
    "<UNDER>": "(?:licen[sc]ed|released|distributed|available) under(?: the terms of)?(?: the| an?)?",
    "<V>": "(?:version |ver |v |v)?",
    "<L>": "licen[sc]e",
}


class LicenseSignature(NamedTuple):
    """A rule that matches one form of license statement.

    Attributes:
        keywords: Lowercase prefilter words. Every match must contain at least one.
        pattern: A case-insensitive, whole-word regex. A space matches any run of ASCII
            punctuation and whitespace, so line breaks and comment markers are ignored.
        confidence: How strongly a match indicates that the text is under the license, from 0 to 1.
    """

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float

    def expanded(self) -> str:
        """Return the pattern with all macros expanded."""
        pattern = self.pattern
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        return pattern

    def regex(self) -> str:
        pattern = self.expanded().replace(" ", f"[{PUNCTUATION_AND_WHITESPACE}]++")
        return f"(?i)(?<!{WORD_CHARACTER})(?:{pattern})(?!{WORD_CHARACTER})"


# Table columns: label, comma-separated keywords, pattern.
_MACHINE_READABLE_TAGS = """
mit                 spdx            <SPDX> mit
mit-0               spdx            <SPDX> mit 0
apache-2.0          spdx            <SPDX> apache 2 0
bsd-2-clause        spdx            <SPDX> bsd 2 clause
bsd-3-clause        spdx            <SPDX> bsd 3 clause
0bsd                spdx            <SPDX> 0bsd
isc                 spdx            <SPDX> isc
zlib                spdx            <SPDX> zlib
bsl-1.0             spdx            <SPDX> bsl 1 0
unlicense           spdx            <SPDX> unlicense
cc0-1.0             spdx            <SPDX> cc0 1 0
mpl-2.0             spdx            <SPDX> mpl 2 0
epl-2.0             spdx            <SPDX> epl 2 0
gpl-2.0-or-later    spdx            <SPDX> gpl 2 0(?: or later|[+])
gpl-2.0             spdx            <SPDX> gpl 2 0(?: only)?
gpl-3.0-or-later    spdx            <SPDX> gpl 3 0(?: or later|[+])
gpl-3.0             spdx            <SPDX> gpl 3 0(?: only)?
lgpl-2.1            spdx            <SPDX> lgpl 2 1(?: only| or later)?
lgpl-3.0            spdx            <SPDX> lgpl 3 0(?: only| or later)?
agpl-3.0            spdx            <SPDX> agpl 3 0(?: only| or later)?
custom              spdx            <SPDX> licenseref [a-z0-9]+
cc-by-nc-nd         creativecommons <CC_URL> by nc nd(?: [1-4] [05])?
cc-by-nc-sa         creativecommons <CC_URL> by nc sa(?: [1-4] [05])?
cc-by-nc            creativecommons <CC_URL> by nc(?: [1-4] [05])?
cc-by-nd            creativecommons <CC_URL> by nd(?: [1-4] [05])?
cc-by-sa            creativecommons <CC_URL> by sa(?: [1-4] [05])?
cc-by-4.0           creativecommons <CC_URL> by 4 0
cc-by-3.0           creativecommons <CC_URL> by 3 0
cc-by-2.0           creativecommons <CC_URL> by 2 0
cc0-1.0             creativecommons creativecommons org publicdomain zero(?: 1 0)?
public-domain       creativecommons creativecommons org publicdomain mark(?: 1 0)?
apache-2.0          apache          apache org licenses license 2 0
mit                 opensource      opensource org licenses? mit
bsd-3-clause        opensource      opensource org licenses? bsd 3 clause
bsd-2-clause        opensource      opensource org licenses? bsd 2 clause
agpl-3.0            gnu             gnu org licenses agpl(?: 3 0)?
lgpl-3.0            gnu             gnu org licenses lgpl 3 0
gpl-3.0             gnu             gnu org licenses gpl 3 0
gpl-2.0             gnu             gnu org licenses (?:old licenses )?gpl 2 0
gfdl-1.3            gnu             gnu org licenses fdl(?: 1 3)?
mpl-2.0             mozilla         mozilla org (?:en us )?mpl 2 0
epl-2.0             eclipse         eclipse org legal epl (?:2 0|v20)
epl-1.0             eclipse         eclipse org legal epl v10
bsl-1.0             boost           boost org license 1 0
odbl-1.0            opendatacommons opendatacommons org licenses odbl
ofl-1.1             sil             scripts sil org ofl
unlicense           unlicense       unlicense org
"""

_LICENSE_TEXT_SENTENCES = """
mit                 hereby          permission is hereby granted free of charge to any person obtaining a copy of this software
mit                 substantial     this permission notice shall be included in all copies or substantial portions
bsl-1.0             hereby          permission is hereby granted free of charge to any person or organization obtaining
ofl-1.1             font            to any person obtaining a copy of the font software
apache-2.0          apache          <UNDER> apache (?:software )?<L> <V>2(?: 0)?
apache-2.0          apache          licensed to the apache software foundation (?:asf )?under one or more contributor
bsd-4-clause        advertising     all advertising materials mentioning features or use of this software
bsd-3-clause        endorse         be used to endorse or promote products derived from this software
bsd                 redistribution  redistribution and use in source and binary forms with or without modification
isc                 fee             distribute this software for any purpose with or without fee is hereby granted
hpnd                fee             and its documentation for any purpose and without fee is hereby granted
postgresql          fee             for any purpose without fee and without a written agreement is hereby granted
zlib                misrepresented  the origin of this software must not be misrepresented
unlicense           unencumbered    this is free and unencumbered software released into the public domain
cc0-1.0             waived          waived all copyright and related or neighbou?ring rights
beerware            beer            you can buy me a beer in return
json                evil            the software shall be used for good not evil
fsfap               royalty         are permitted in any medium without royalty provided the copyright notice
blessing            blessing        in place of a legal notice here is a blessing
artistic-1.0-perl   perl            under the same terms as perl(?: 5)? itself
mpl-2.0             mozilla         this source code form is subject to the terms of the mozilla public <L>(?: <V>2 0)?
mpl-1.1             mozilla         contents of this file are subject to the mozilla public <L> <V>1 1
agpl-3.0            affero          <AGPL> <FSF> (?:either )?<V>3(?: <LATER>)?
lgpl-3.0            lesser,library  <LGPL> <FSF> (?:either )?<V>3(?: <LATER>)?
lgpl-2.1            lesser,library  <LGPL> <FSF> (?:either )?<V>2 1(?: <LATER>)?
lgpl-2.0            lesser,library  <LGPL> <FSF> (?:either )?<V>2(?: <LATER>)?
gpl-3.0-or-later    foundation      <GPL> <FSF> (?:either )?<V>3 <LATER>
gpl-2.0-or-later    foundation      <GPL> <FSF> (?:either )?<V>2 <LATER>
gpl-3.0             foundation      <GPL> (?:<V>3 <FSF>|<FSF> <V>3)
gpl-2.0             foundation      <GPL> (?:<V>2 <FSF>|<FSF> <V>2)
gfdl                invariant       with no invariant sections no front cover texts
ogl-uk              sector          contains public sector information licensed under the open government <L>
proprietary         reproduced      no part of this (?:publication|book|document|work|website) may be reproduced
proprietary         prohibited      unauthori[sz]ed (?:copying|reproduction|distribution)(?: of this [a-z]+)?(?: via any medium)? is (?:strictly )?prohibited
proprietary         rewritten       may not be published broadcast rewritten or redistributed
no-ai-training      train,training  (?:may|must|shall) not be used (?:to train|for training) (?:any )?(?:ai|artificial intelligence|machine learning)
no-ai-training      mining          (?:rights (?:are reserved including those )?for text and data mining|text and data mining is prohibited)
"""

_VERSIONED_LICENSE_NAMES = """
agpl-3.0            affero          <AGPL> <V>3(?: 0)?(?: <LATER>)?
agpl-3.0            agpl,agplv3     (?:gnu )?agpl(?: <V>|v)3(?: 0)?
lgpl-3.0            lesser,library  <LGPL> <V>3(?: 0)?(?: <LATER>)?
lgpl-2.1            lesser,library  <LGPL> <V>2 1(?: <LATER>)?
lgpl-2.0            lesser,library  <LGPL> <V>2(?: 0)?(?: <LATER>)?
lgpl-3.0            lgpl,lgplv3     (?:gnu )?lgpl(?: <V>|v)3(?: 0)?
lgpl-2.1            lgpl,lgplv2     (?:gnu )?lgpl(?: <V>|v)2 1
gpl-3.0-or-later    general         <GPL> <V>3(?: 0)? <LATER>
gpl-2.0-or-later    general         <GPL> <V>2(?: 0)? <LATER>
gpl-3.0             general         <GPL> <V>3(?: 0)?
gpl-2.0             general         <GPL> <V>2(?: 0)?
gpl-1.0             general         <GPL> <V>1(?: 0)?
gpl-3.0             general         version 3 of the <GPL>
gpl-2.0             general         version 2 of the <GPL>
gpl-3.0-or-later    gpl,gplv3       (?:gnu )?gpl(?: <V>|v)3(?: 0)?(?: <LATER>|[+])
gpl-2.0-or-later    gpl,gplv2       (?:gnu )?gpl(?: <V>|v)2(?: 0)?(?: <LATER>|[+])
gpl-3.0             gpl,gplv3       (?:gnu )?gpl(?: <V>|v)3(?: 0)?
gpl-2.0             gpl,gplv2       (?:gnu )?gpl(?: <V>|v)2(?: 0)?
gfdl-1.3            documentation   <GFDL> <V>1 3
gfdl-1.2            documentation   <GFDL> <V>1 2
gfdl-1.1            documentation   <GFDL> <V>1 1
apache-2.0          apache          apache (?:(?:software )?<L> <V>2(?: 0)?|<V>2(?: 0)? <L>)
apache-1.1          apache          apache (?:software )?<L> <V>1 1
mpl-2.0             mozilla,mpl     (?:mozilla public <L>|mpl) <V>2 0
mpl-1.1             mozilla,mpl     (?:mozilla public <L>|mpl) <V>1 1
epl-2.0             eclipse,epl     (?:eclipse public <L>|epl) <V>2 0
epl-1.0             eclipse,epl     (?:eclipse public <L>|epl) <V>1 0
eupl-1.2            union,eupl      (?:european union public <L>|eupl) <V>1 2
eupl-1.1            union,eupl      (?:european union public <L>|eupl) <V>1 1
cddl-1.1            cddl            cddl <V>1 1
cddl-1.0            cddl            cddl <V>1 0
artistic-2.0        artistic        artistic (?:<L> )?<V>2 0
afl-3.0             academic,afl    (?:academic free <L>|afl) <V>3 0
osl-3.0             software,osl    (?:open software <L>|osl) <V>3 0
ecl-2.0             educational     educational community <L> <V>2 0
lppl-1.3            latex,lppl      (?:latex project public <L>|lppl) <V>1 3[abc]?
cecill-2.1          cecill          cecill (?:<L> )?<V>2 1
zpl-2.1             zope,zpl        (?:zope public <L>|zpl) <V>2 1
php-3.01            php             (?:php <L> <V>3 01|version 3 01 of the php <L>)
apsl-2.0            apple,apsl      (?:apple public source <L>|apsl) <V>2 0
mulanpsl-2.0        mulan           mulan (?:psl|permissive software <L>) <V>2
elastic-2.0         elastic         elastic <L> <V>2(?: 0)?
busl-1.1            business,busl   (?:business source <L>|busl) <V>1 1
cc-by-nc-nd-4.0     cc,commons      (?:cc by nc nd|<CC> <NC> <ND>) <V>4 0
cc-by-nc-nd-3.0     cc,commons      (?:cc by nc nd|<CC> <NC> <ND>) <V>3 0
cc-by-nc-nd-2.0     cc,commons      (?:cc by nc nd|<CC> <NC> <ND>) <V>2 0
cc-by-nc-sa-4.0     cc,commons      (?:cc by nc sa|<CC> <NC> <SA>) <V>4 0
cc-by-nc-sa-3.0     cc,commons      (?:cc by nc sa|<CC> <NC> <SA>) <V>3 0
cc-by-nc-sa-2.0     cc,commons      (?:cc by nc sa|<CC> <NC> <SA>) <V>2 0
cc-by-nc-4.0        cc,commons      (?:cc by nc|<CC> <NC>) <V>4 0
cc-by-nc-3.0        cc,commons      (?:cc by nc|<CC> <NC>) <V>3 0
cc-by-nc-2.0        cc,commons      (?:cc by nc|<CC> <NC>) <V>2 0
cc-by-nd-4.0        cc,commons      (?:cc by nd|<CC> <ND>) <V>4 0
cc-by-nd-3.0        cc,commons      (?:cc by nd|<CC> <ND>) <V>3 0
cc-by-nd-2.0        cc,commons      (?:cc by nd|<CC> <ND>) <V>2 0
cc-by-sa-4.0        cc,commons      (?:cc by sa|<CC> <SA>) <V>4 0
cc-by-sa-3.0        cc,commons      (?:cc by sa|<CC> <SA>) <V>3 0
cc-by-sa-2.5        cc,commons      (?:cc by sa|<CC> <SA>) <V>2 5
cc-by-sa-2.0        cc,commons      (?:cc by sa|<CC> <SA>) <V>2 0
cc-by-4.0           cc,commons      (?:cc by|<CC>(?: <L>)?) <V>4 0
cc-by-3.0           cc,commons      (?:cc by|<CC>(?: <L>)?) <V>3 0
cc-by-2.5           cc,commons      (?:cc by|<CC>(?: <L>)?) <V>2 5
cc-by-2.0           cc,commons      (?:cc by|<CC>(?: <L>)?) <V>2 0
cc0-1.0             cc0,commons     (?:cc0|creative commons zero) <V>1 0(?: universal)?
"""

_LICENSE_NAMES = """
cc-by-nc-nd         cc,commons      cc by nc nd|<CC> <NC> <ND>
cc-by-nc-sa         cc,commons      cc by nc sa|<CC> <NC> <SA>
cc-by-nc            cc,commons      cc by nc|<CC> <NC>
cc-by-nd            cc,commons      cc by nd|<CC> <ND>
cc-by-sa            cc,commons      cc by sa|<CC> <SA>
cc-by-sa            namensnennung   namensnennung weitergabe unter gleichen bedingungen
cc-by-nc            namensnennung   namensnennung (?:nicht(?: )?kommerziell|keine kommerzielle nutzung)
cc-by-nd            namensnennung   namensnennung keine bearbeitung(?:en)?
cc-by-sa            partage         attribution partage dans les m[eêÊ]mes conditions
cc-by-nc            commerciale     attribution pas d(?: |’)utilisation commerciale
cc-by-sa            reconocimiento  reconocimiento compartir(?: )?igual
cc-by-nc            reconocimiento  reconocimiento no(?: )?comercial
cc-attribution      commons         <CC>(?: <L>)?
cc0-1.0             cc0,commons     cc0|creative commons zero
agpl                affero          <AGPL>
lgpl                lesser,library  <LGPL>
gfdl                documentation   <GFDL>
gnu-gpl             gnu             gnu (?:general public <L>|gpl)
gnu-gpl             publique        licence publique g[eéÉ]n[eéÉ]rale(?: gnu)?
gnu-gpl             licencia        licencia p[uúÚ]blica general(?: de)? gnu
mit-0               mit             mit no attribution
mit                 mit             <UNDER> mit(?: <L>)?
mit                 mit,expat       (?:mit|expat)(?: style)? licen[sc]ed?
x11                 x11             x11 <L>
bsd-4-clause        bsd             (?:bsd 4 clause|(?:4 clause|original) bsd <L>)
bsd-3-clause        bsd             (?:bsd 3 clause|(?:3 clause|three clause|new|revised|modified) bsd <L>)
bsd-2-clause        bsd             (?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd <L>)
bsd-2-clause        freebsd         freebsd <L>
0bsd                bsd             bsd zero clause|zero clause bsd
bsd                 bsd             bsd(?: style| like)? licen[sc]ed?
apache              apache          apache (?:software )?<L>
mpl                 mozilla         mozilla public <L>
epl                 eclipse         eclipse public <L>
edl                 eclipse         eclipse distribution <L>
eupl                union           european union public <L>
cddl                development     common development and distribution <L>
cpl                 common          common public <L>
cpal                attribution     common public attribution <L>
isc                 isc             isc <L>
zlib                zlib            zlib(?: libpng)? <L>
bsl-1.0             boost           boost software <L>(?: <V>1 0)?
artistic            artistic        artistic <L>
psf                 python,psf      (?:python software foundation|psf) <L>
ruby                ruby            ruby <L>
openssl             openssl         openssl <L>
postgresql          postgresql      postgresql <L>
ncsa                ncsa            (?:university of illinois )?ncsa open source <L>
ms-pl               microsoft       microsoft public <L>
ms-rl               microsoft       microsoft reciprocal <L>
ipl                 ibm             ibm public <L>
npl                 netscape        netscape public <L>
oldap               openldap        openldap public <L>
upl                 permissive      universal permissive <L>
blueoak             oak             blue oak model <L>
sleepycat           sleepycat       sleepycat (?:public )?<L>
nasa                nasa            nasa open source agreement
w3c                 w3c             w3c (?:software|document)(?: and document)?(?: notice and)? <L>
unicode             unicode         unicode (?:inc )?<L>(?: agreement)?
cecill-b            cecill          cecill b
cecill-c            cecill          cecill c
cern-ohl            cern            cern (?:ohl|open hardware <L>)
ofl-1.1             font            (?:sil )?open font <L>(?: <V>1 1)?
free-art            art             free art <L>|licence art libre
opl                 publication     open publication <L>
odbl-1.0            database,odbl   open database <L>|odbl
odc-by              commons         open data commons attribution <L>
pddl                dedication      public domain dedication (?:and )?<L>
cdla-permissive     permissive      (?:community data <L> agreement|cdla) permissive
cdla-sharing        sharing         (?:community data <L> agreement|cdla) sharing
ogl-canada          canada          open government <L> canada
ogl-uk              government      open government <L>
etalab              ouverte         licence ouverte
dl-de               datenlizenz     datenlizenz deutschland
sspl                server          server side public <L>
polyform            polyform        polyform (?:<NC>|strict|shield|small business|perimeter)
commons-clause      commons         commons clause
hippocratic         hippocratic     hippocratic <L>
openrail            openrail,rail   open(?: )?rail m
unlicense           unlicense       the unlicense
wtfpl               wtfpl           wtfpl
beerware            beer,beerware   beer(?: )?ware <L>
"""

_RIGHTS_RESERVED_NOTICES = """
reserved            reserved        all rights reserved
rights-reserved     vorbehalten     alle rechte vorbehalten
rights-reserved     droits          tous droits r[eéÉ]serv[eéÉ]s
rights-reserved     reservados      todos los derechos reservados|reservados todos los derechos
rights-reserved     direitos        todos os direitos reservados
rights-reserved     riservati       tutti i diritti (?:sono )?riservati
rights-reserved     voorbehouden    alle rechten voorbehouden
proprietary         proprietary     proprietary and confidential|confidential and proprietary
proprietary         agreement       end user <L> agreement
non-commercial      only            for (?:personal (?:and |or )?)?<NC> (?:use|purposes) only
research-only       research        for (?:academic )?research (?:use|purposes) only
public-domain       domain          (?:released|placed|dedicated|is) (?:in|into|to) the public domain
public-domain       gemeinfrei      ist gemeinfrei
public-domain       domaine         est dans le domaine public
public-domain       dominio         (?:es de|en el) dominio p[uúÚ]blico
"""

_LICENSE_MENTIONS = """
cc-by               cc              cc by
gpl                 general         general public license
creative-commons    commons         creative commons
creative-commons    reserved        some rights reserved
copyright           copyright       copyright (?:c |© )?(?:19|20)[0-9]{2}
"""


def _parse_signatures(table: str, confidence: float) -> list[LicenseSignature]:
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        LicenseSignature(label, tuple(keywords.split(",")), pattern, confidence)
        for label, keywords, pattern in rows
    ]


SIGNATURES = (
    *_parse_signatures(_MACHINE_READABLE_TAGS, 1.0),
    *_parse_signatures(_LICENSE_TEXT_SENTENCES, 0.95),
    *_parse_signatures(_VERSIONED_LICENSE_NAMES, 0.9),
    *_parse_signatures(_LICENSE_NAMES, 0.75),
    *_parse_signatures(_RIGHTS_RESERVED_NOTICES, 0.6),
    *_parse_signatures(_LICENSE_MENTIONS, 0.4),
)
