"""Signatures of licences and notices, most specific first.

Each line holds a label, a keyword and a pattern. Texts are compared as lower-case words
with one space between them, so `CC BY-NC 4.0` reads `cc by nc 4 0`. A pattern is tried
only where its keyword occurs; a rule's line number is its priority.
"""

SIGNATURES = r"""
mit-text | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc-text | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd-text | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
bsl-1.0-text | hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
unicode-text | hereby | permission is hereby granted free of charge to any person obtaining a copy of (?:the )?unicode data files
ofl-text | hereby | permission is hereby granted free of charge to any person obtaining a copy of the font software
hpnd-text | hereby | permission to use copy modify (?:and )?distribute(?: and sell)? this software and its documentation for any purpose (?:and without fee )?is hereby granted
postgresql-text | hereby | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd-4-clause-text | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause-text | endorse | neither the names? of .{1,80}? may be used to endorse or promote products derived from this software
bsd-2-clause-text | redistribution | redistribution and use in source and binary forms with or without modification are permitted
zlib-text | misrepresented | the origin of this software must not be misrepresented
unlicense-text | unencumbered | this is free and unencumbered software released into the public domain
wtfpl-text | fuck | you just do what the fuck you want to
beerware-text | beer | (?:you can )?buy me a beer in return
apache-2.0-text | apache | licensed under the apache license version 2 0 the license you may not use this file except in compliance
apache-2.0-text | apache | apache license version 2 0 january 2004
gpl-3.0-text | gnu | gnu general public license version 3 29 june 2007
gpl-2.0-text | gnu | gnu general public license version 2 june 1991
gpl-1.0-text | gnu | gnu general public license version 1 february 1989
agpl-3.0-text | affero | gnu affero general public license version 3 19 november 2007
lgpl-2.1-text | lesser | gnu lesser general public license version 2 1 february 1999
lgpl-3.0-text | lesser | gnu lesser general public license version 3 29 june 2007
lgpl-2.0-text | library | gnu library general public license version 2 june 1991
fdl-1.3-text | documentation | gnu free documentation license version 1 3 3 november 2008
fdl-1.2-text | documentation | gnu free documentation license version 1 2 november 2002
mpl-2.0-text | mozilla | this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0
mpl-1.1-text | mozilla | the contents of this file are subject to the mozilla public license version 1 1
cddl-text | common development | the contents of this file are subject to the terms of the common development and distribution license
epl-2.0-text | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license (?:v )?2 0
epl-1.0-text | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
spdx-mit | spdx | spdx license identifier mit
spdx-isc | spdx | spdx license identifier isc
spdx-apache-2.0 | spdx | spdx license identifier apache 2 0
spdx-gpl-2.0-or-later | spdx | spdx license identifier gpl 2 0 (?:or later)
spdx-gpl-2.0-only | spdx | spdx license identifier gpl 2 0(?: only)?
spdx-gpl-3.0-or-later | spdx | spdx license identifier gpl 3 0 (?:or later)
spdx-gpl-3.0-only | spdx | spdx license identifier gpl 3 0(?: only)?
spdx-agpl-3.0 | spdx | spdx license identifier agpl 3 0(?: only| or later)?
spdx-lgpl-2.1 | spdx | spdx license identifier lgpl 2 1(?: only| or later)?
spdx-lgpl-3.0 | spdx | spdx license identifier lgpl 3 0(?: only| or later)?
spdx-bsd-2-clause | spdx | spdx license identifier bsd 2 clause
spdx-bsd-3-clause | spdx | spdx license identifier bsd 3 clause
spdx-mpl-2.0 | spdx | spdx license identifier mpl 2 0
spdx-epl-2.0 | spdx | spdx license identifier epl 2 0
spdx-cc0-1.0 | spdx | spdx license identifier cc0 1 0
spdx-cc-by-4.0 | spdx | spdx license identifier cc by 4 0
spdx-cc-by-sa-4.0 | spdx | spdx license identifier cc by sa 4 0
spdx-unlicense | spdx | spdx license identifier unlicense
spdx-zlib | spdx | spdx license identifier zlib
spdx-other | spdx | spdx license identifier [^ ]+
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-nd-3.0 | cc | cc by nc nd 3 0
cc-by-nc-nd-2.5 | cc | cc by nc nd 2 5
cc-by-nc-nd-2.0 | cc | cc by nc nd 2 0
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0
cc-by-nc-sa-2.5 | cc | cc by nc sa 2 5
cc-by-nc-sa-2.0 | cc | cc by nc sa 2 0
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nc-2.5 | cc | cc by nc 2 5
cc-by-nc-2.0 | cc | cc by nc 2 0
cc-by-nc | cc | cc by nc
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nd-3.0 | cc | cc by nd 3 0
cc-by-nd | cc | cc by nd
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa-2.5 | cc | cc by sa 2 5
cc-by-sa-2.0 | cc | cc by sa 2 0
cc-by-sa | cc | cc by sa
cc-by-4.0 | cc | cc by 4 0
cc-by-3.0 | cc | cc by 3 0
cc-by-2.5 | cc | cc by 2 5
cc-by-2.0 | cc | cc by 2 0
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd(?: [0-9] [0-9])?
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa(?: [0-9] [0-9])?
cc-by-nc | creativecommons | creativecommons org licenses by nc(?: [0-9] [0-9])?
cc-by-nd | creativecommons | creativecommons org licenses by nd(?: [0-9] [0-9])?
cc-by-sa | creativecommons | creativecommons org licenses by sa(?: [0-9] [0-9])?
cc-by | creativecommons | creativecommons org licenses by(?: [0-9] [0-9])?
cc0 | creativecommons | creativecommons org publicdomain zero(?: 1 0)?
public-domain-mark | creativecommons | creativecommons org publicdomain mark(?: 1 0)?
cc-by-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [0-9] [0-9])?
cc-by-nc-sa | commons | creative commons attribution non ?commercial share ?alike(?: [0-9] [0-9])?
cc-by-nc | commons | creative commons attribution non ?commercial(?: [0-9] [0-9])?
cc-by-nd | commons | creative commons attribution no ?deriv(?:ative)?s?(?: [0-9] [0-9])?
cc-by-sa | commons | creative commons attribution share ?alike(?: [0-9] [0-9])?
cc-by | commons | creative commons attribution(?: [0-9] [0-9])?
cc0 | commons | creative commons (?:zero|cc0|public domain dedication)
creative-commons | commons | creative commons(?: licen[cs]e)?
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
gpl-3.0-or-later | general | (?:gnu )?general public licen[cs]e (?:as published by the free software foundation )?(?:either )?version 3 (?:of the licen[cs]e )?or (?:at your option )?any later version
gpl-2.0-or-later | general | (?:gnu )?general public licen[cs]e (?:as published by the free software foundation )?(?:either )?version 2 (?:of the licen[cs]e )?or (?:at your option )?any later version
agpl-3.0 | affero | (?:gnu )?affero general public licen[cs]e(?: as published by the free software foundation)?(?: either)? v(?:ersion)? ?3(?: 0)?
agpl | affero | (?:gnu )?affero general public licen[cs]e
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)? v(?:ersion)? ?3(?: 0)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)? v(?:ersion)? ?2 1
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
lgpl-2.0 | library | (?:gnu )?library general public licen[cs]e(?: version 2)?
gpl-3.0 | general | (?:gnu )?general public licen[cs]e(?: as published by the free software foundation)?(?: either)? v(?:ersion)? ?3(?: 0)?
gpl-2.0 | general | (?:gnu )?general public licen[cs]e(?: as published by the free software foundation)?(?: either)? v(?:ersion)? ?2(?: 0)?
gpl-1.0 | general | (?:gnu )?general public licen[cs]e(?: as published by the free software foundation)?(?: either)? v(?:ersion)? ?1(?: 0)?
classpath-exception | classpath | classpath exception
gcc-exception | gcc | gcc runtime library exception
gpl | general | (?:gnu )?general public licen[cs]e
gpl-3.0 | gpl | gpl ?(?:v(?:ersion)? ?)?3(?: 0)?
gpl-2.0 | gpl | gpl ?(?:v(?:ersion)? ?)?2(?: 0)?
gpl-3.0 | gplv3 | gplv3
gpl-2.0 | gplv2 | gplv2
lgpl-3.0 | lgplv3 | lgplv3
lgpl-2.1 | lgplv2 | lgplv2(?: 1)?
agpl-3.0 | agplv3 | agplv3
lgpl-3.0 | lgpl | lgpl ?(?:v(?:ersion)? ?)?3(?: 0)?
lgpl-2.1 | lgpl | lgpl ?(?:v(?:ersion)? ?)?2 1
agpl-3.0 | agpl | agpl ?(?:v(?:ersion)? ?)?3(?: 0)?
gpl | gpl | (?:gnu gpl|gpl licen[cs]ed?|(?:under|with) (?:the )?gpl)
lgpl | lgpl | (?:gnu lgpl|lgpl licen[cs]ed?|(?:under|with) (?:the )?lgpl)
agpl | agpl | (?:gnu agpl|agpl licen[cs]ed?|(?:under|with) (?:the )?agpl)
fdl-1.3 | documentation | (?:gnu )?free documentation licen[cs]e version 1 3
fdl-1.2 | documentation | (?:gnu )?free documentation licen[cs]e version 1 2
fdl-1.1 | documentation | (?:gnu )?free documentation licen[cs]e version 1 1
fdl | documentation | (?:gnu )?free documentation licen[cs]e
apache-2.0 | apache | apache (?:software )?licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?
apache-1.1 | apache | apache (?:software )?licen[cs]e(?: v(?:ersion)?)? ?1 1
apache-1.0 | apache | apache (?:software )?licen[cs]e(?: v(?:ersion)?)? ?1 0
apache-2.0 | apache | apache 2(?: 0)?(?: licen[cs]ed?)?
apache | apache | apache (?:software )?licen[cs]ed?
mit-0 | attribution | mit no attribution
mit-modern | modern | mit licen[cs]e modern variant
mit | mit | (?:the )?mit licen[cs]ed?
mit | mit | (?:under|with) (?:the )?(?:terms of (?:the )?)?mit
mit | expat | expat licen[cs]e
x11 | x11 | (?:mit )?x11 licen[cs]e
isc | isc | isc licen[cs]ed?
isc | consortium | internet systems consortium licen[cs]e
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd|old bsd)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[cs]e)?
bsd-2-clause | freebsd | freebsd(?: licen[cs]e)?
0bsd | bsd | (?:bsd 0 clause|zero clause bsd|bsd zero clause)(?: licen[cs]e)?
bsd | bsd | bsd (?:style )?licen[cs]ed?
bsd | berkeley | berkeley software distribution licen[cs]e
mpl-2.0 | mozilla | mozilla public licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?
mpl-1.1 | mozilla | mozilla public licen[cs]e(?: v(?:ersion)?)? ?1 1
mpl-1.0 | mozilla | mozilla public licen[cs]e(?: v(?:ersion)?)? ?1 0
mpl | mozilla | mozilla public licen[cs]e
mpl-2.0 | mpl | mpl ?2 0
mpl-1.1 | mpl | mpl ?1 1
npl-1.1 | netscape | netscape public licen[cs]e(?: version 1 [01])?
epl-2.0 | eclipse | eclipse public licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?
epl-1.0 | eclipse | eclipse public licen[cs]e(?: v(?:ersion)?)? ?1(?: 0)?
epl | eclipse | eclipse public licen[cs]e
edl-1.0 | eclipse | eclipse distribution licen[cs]e(?: version 1 0)?
eupl-1.2 | european | european union public licen[cs]e v(?:ersion)? ?1 2
eupl-1.1 | european | european union public licen[cs]e v(?:ersion)? ?1 1
eupl | european | european union public licen[cs]e
cddl-1.1 | distribution | common development and distribution licen[cs]e(?: cddl)? v(?:ersion)? ?1 1
cddl-1.0 | distribution | common development and distribution licen[cs]e(?: cddl)? v(?:ersion)? ?1 0
cddl | distribution | common development and distribution licen[cs]e
cpl-1.0 | common | common public licen[cs]e(?: v(?:ersion)? ?1 0)?
cpal-1.0 | attribution | common public attribution licen[cs]e(?: version 1 0)?
ipl-1.0 | ibm | ibm public licen[cs]e(?: version 1 0)?
apsl-2.0 | apple | apple public source licen[cs]e(?: version 2 0)?
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
artistic-2.0 | artistic | artistic licen[cs]e(?: version)? 2(?: 0)?
artistic-1.0 | artistic | artistic licen[cs]e(?: version)? 1(?: 0)?
artistic | artistic | artistic licen[cs]e
perl-5 | perl | same terms as perl(?: itself)?
python-2.0 | python | python software foundation licen[cs]e(?: version 2)?
php-3.01 | php | php licen[cs]e(?: version 3 01)?
ruby | ruby | ruby(?: s)? licen[cs]e
openssl | openssl | openssl licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
bsl-1.0 | boost | boost software licen[cs]e(?: version 1 0)?
busl-1.1 | business | business source licen[cs]e(?: 1 1| version 1 1)?
sspl-1.0 | server | server side public licen[cs]e(?: version 1)?
elastic-2.0 | elastic | elastic licen[cs]e(?: version)?(?: 2 0)?
commons-clause | clause | commons clause(?: licen[cs]e)?(?: condition)?
ofl-1.1 | font | (?:sil )?open font licen[cs]e(?: version)?(?: 1 1)?
odbl-1.0 | database | open (?:data commons open )?database licen[cs]e(?: v1 0)?
odc-by-1.0 | odc | (?:odc by|odc attribution licen[cs]e)
pddl-1.0 | pddl | pddl(?: 1 0)?
cdla-permissive-2.0 | community data | community data licen[cs]e agreement permissive(?: version)?(?: [12] 0)?
cdla-permissive-2.0 | cdla | cdla permissive(?: version)?(?: [12] 0)?
cdla-sharing-1.0 | community data | community data licen[cs]e agreement sharing(?: version)?(?: 1 0)?
cdla-sharing-1.0 | cdla | cdla sharing(?: version)?(?: 1 0)?
ogl-3.0 | government | open government licen[cs]e v(?:ersion)? ?3 0
ogl | government | open government licen[cs]e
openrail | openrail | (?:creativeml )?openrail(?: m)?(?: licen[cs]e)?
llama-community | llama | llama [0-9](?: [0-9])? community licen[cs]e
w3c | w3c | w3c software (?:notice and |and document )?licen[cs]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
public-domain | domain | (?:dedicated|released|placed|released in)(?: in)?(?: to)?(?: into)? the public domain
public-domain | domain | (?:is|are) (?:in )?(?:the )?public domain
proprietary | proprietary | (?:proprietary and confidential|confidential and proprietary)
proprietary | proprietary | proprietary licen[cs]e
no-commercial-use | commercial | (?:not for|no) commercial use
no-redistribution | redistribution | redistribution (?:of this file )?is (?:strictly )?prohibited
no-redistribution | unauthori | unauthori[sz]ed copying (?:of this file )?is (?:strictly )?prohibited
no-reproduction | reproduced | (?:may not|must not|may) be reproduced (?:in any form )?without (?:prior )?(?:written )?permission
end-user-licence | user | end user licen[cs]e agreement
all-rights-reserved | reserved | all rights reserved
some-rights-reserved | reserved | some rights reserved
copyright-notice | copyright | copyright (?:c )?(?:19|20)[0-9][0-9](?: (?:19|20)[0-9][0-9])?
licence-reference | licen | (?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:the )?[^ ]+(?: public)? licen[cs]e
licence-reference | licen | see (?:the )?licen[cs]e(?: txt| md)?(?: file)? for (?:more )?(?:details|information)
"""
