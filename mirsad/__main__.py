from mirsad.cli import main

main()
