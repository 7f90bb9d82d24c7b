from litcurate.cli import main

main()
