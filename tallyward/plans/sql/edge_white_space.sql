-- A pattern for Unicode white space at either end of a text.
'^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$'
