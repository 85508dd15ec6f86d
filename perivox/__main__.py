from perivox.cli import main

main()
