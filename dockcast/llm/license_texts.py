"""Wording of common public licenses as templates.

``[...]`` marks words that may be missing and ``{n}`` up to ``n`` words of any
kind, such as names and list numbers. All other words are mandatory.
"""

_AS_IS = """
The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and [noninfringement] [non-infringement]. In no event shall
{12} be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from,
out of or in connection with the software or the use or other dealings in the software.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: {1} Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. {1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
{1} Neither the name of {12} nor the names of [its] [{2}] contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
This software is provided by {12} "as is" and any express or implied warranties, including, but not limited to, the implied
warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall {12} be liable for any
direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the
use of this software, even if advised of the possibility of such damage.
"""

# Whole licenses, and the whole notices that the longer licenses ask for in each file.
FULL = {
    "mit": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice [(including
the next paragraph)] shall be included in all copies or substantial portions of the Software.
""" + _AS_IS,
    "isc": """
Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. The software is provided "as is" and
{12} disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness. In
no event shall {12} be liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting
from loss of use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in
connection with the use or performance of this software.
""",
    "bsd-2-clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    "zlib": """
This software is provided 'as-is', without any express or implied warranty. In no event will the [author] [authors] be held liable for
any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: {1} The
origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this
software in a product, an acknowledgment in the product documentation would be appreciated but is not required. {1} Altered
source versions must be plainly marked as such, and must not be misrepresented as being the original software. {1} This notice
may not be removed or altered from any source distribution.
""",
    "unlicense": """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile,
sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this software
dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the
public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.
""" + _AS_IS,
    "apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at [http] [https]://[www.]apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "as is" basis, without warranties or
conditions of any kind, either express or implied. See the License for the specific language governing permissions and
limitations under the License.
""",
    "gpl": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of
merchantability or fitness for a particular purpose. See the GNU General Public License for more details.
""",
    "mpl-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at [http] [https]://mozilla.org/MPL/2.0/.
""",
}

# Short statements that name a license without its wording.
NOTICES = {
    "apache-2.0": ["licensed under the Apache License, Version 2.0"],
    "gpl": ["is licensed under the [terms of the] GNU [{1}] General Public License"],
    "gpl-3.0": ["is licensed under the [terms of the] GNU General Public License version 3"],
    "mit": ["under the MIT License"],
    "cc-by": ["licensed under [a] CC BY {1} 0", "Creative Commons Attribution {2} International License"],
    "cc-by-nc": ["licensed under [a] CC BY-NC {1} 0", "Creative Commons Attribution-NonCommercial {2} International License"],
}
